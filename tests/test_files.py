"""CSV sources and sinks: round trips with awkward text, and file-order numbering."""

from __future__ import annotations

import os

from tracewise.sources.files import ORDER_CSV, load_domain_file, read_csv, write_csv


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up order rows with commas, quotes, apostrophes, accents, line breaks and NULLs
    rows = [(1, 'Sartén "pro", 24cm', 190.0, "Región de O'Higgins", None, "B", "R", " padded ",
             ""),
            (2, "línea\r\nnueva", None, "x", "y", "z", "w", "v", "e@x.org")]
    df = spark.createDataFrame(rows, ORDER_CSV)
    path = os.path.join(scratch, "orders")
    write_csv(df, path)
    back = read_csv(spark, path, ORDER_CSV)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    write_csv(df.limit(1), path)
    assert read_csv(spark, path, ORDER_CSV).count() == 1


def test_domain_file_numbered_in_file_order(spark, scratch):
    path = os.path.join(scratch, "domains.csv")
    names = [f"d{i}.example" for i in range(3000)] + ["", "UPPER.example", "d5.example",
                                                      '""', " pad.example "]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("domain\n")
        for n in names:
            fh.write(f"{n}\n")
    rows = load_domain_file(spark, path).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(names) + 1))
    want = [None if n == "" else ("" if n == '""' else n) for n in names]
    assert [r.domain for r in rows] == want


def test_sales_csv_with_crlf_quotes_and_accents(spark, scratch):
    from tracewise.plans.orders import sales_file_scan_csv
    path = os.path.join(scratch, "sales.csv")
    # made-up sales lines in the exported layout
    text = ("Transaction ID,Date,Product Category,Product Name,Units Sold,Unit Price,"
            "Total Revenue,Region,Payment Method\r\n"
            "1,2024-01-01,Home,\"Lamp, desk\",2,19.5,39.0,Europe,Card\r\n"
            "2,2024-01-02,Home,\"Café \"\"Oro\"\" \",1,,,Asia,PayPal\r\n"
            "2,2024-01-02,Home,\"Café \"\"Oro\"\" \",1,,,Asia,PayPal\r\n"
            "3,2024-01-03,Toys,Ñandú,1,12000000.0,12000000.0,North America,Card\r\n")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = [tuple(r) for r in sales_file_scan_csv(spark, path).collect()]
    assert sorted(rows, key=str) == sorted([("Lamp, desk", 19.5), ('Café "Oro" ', None),
                                            ('Café "Oro" ', None), ("Ñandú", 12000000.0)], key=str)


def test_several_domain_files_are_numbered_by_name(spark, scratch):
    for name, size in (("a.csv", 3), ("b.csv", 500)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("domain\n" + "".join(f"{name}-{i}\n" for i in range(size)))
    rows = load_domain_file(spark, scratch).orderBy("id").collect()
    assert [r.domain for r in rows] == [f"a.csv-{i}" for i in range(3)] + [f"b.csv-{i}" for i in range(500)]


def test_sales_files_are_split_unless_fields_have_line_breaks(spark, scratch):
    from tracewise.sources.files import SALES_CSV, has_line_breaks, read_sales_csv
    rows = [(i, None, "Home", f'Lamp, "{i}"', 1, 2.0, 2.0, "Asia", "Card") for i in range(2000)]
    plain, broken = os.path.join(scratch, "plain"), os.path.join(scratch, "broken")
    write_csv(spark.createDataFrame(rows, SALES_CSV).coalesce(1), plain)
    write_csv(spark.createDataFrame([*rows, (9999, None, "Home", 'Lamp\n"new"', 1, 2.0, 2.0, "Asia", "Card")], SALES_CSV).coalesce(1), broken)
    assert (has_line_breaks(spark, plain), has_line_breaks(spark, broken)) == (False, True)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = read_sales_csv(spark, plain)
        assert df.rdd.getNumPartitions() > 4 and df.select("product_name").distinct().count() == df.count() == 2000
        assert read_sales_csv(spark, broken).where("product_name = 'Lamp\\n\"new\"'").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
