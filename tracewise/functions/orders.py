"""Column helpers for the order workload: stage order, vocabularies,
price text and the stage-change notification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five stage topics, in the order an order moves through them.
STAGES = ("Procesando", "Preparacion", "Finalizado", "Enviado", "Entregado")

# Vocabularies the order-file generator picks from: payment gateways, card
# brands, banks, Chilean regions, street addresses and mail domains.
PAYMENT_GATEWAYS = ("MercadoPago", "Webpay", "EtPay", "Kiphu")
CARD_BRANDS = ("VISA", "Mastercard", "AMEX")
BANKS = ("Santander", "Banco de Chile", "Banco Estado", "Banco BCI", "Banco Falabella")
REGIONS = (
    "Región de Arica y Parinacota", "Región de Tarapacá", "Región de Antofagasta",
    "Región de Atacama", "Región de Coquimbo", "Región de Valparaíso",
    "Región Metropolitana de Santiago", "Región del Libertador General Bernardo O'Higgins",
    "Región del Maule", "Región de Ñuble", "Región del Biobío",
    "Región de La Araucanía", "Región de Los Ríos", "Región de Los Lagos",
    "Región de Aysén del General Carlos Ibáñez del Campo",
    "Región de Magallanes y de la Antártica Chilena",
)
ADDRESSES = (
    "Av. Siempre Viva 742", "Calle Falsa 123", "Los Alerces 456",
    "La Florida 789", "Camino del Inca 1010", "Providencia 234",
    "Gran Avenida 567", "Paseo Ahumada 890", "Av. O'Higgins 678",
    "Plaza Italia 111", "Cerro Alegre 222", "Puerto Varas 333",
    "Villarrica 444", "Valdivia 555", "La Serena 666",
)
MAIL_DOMAINS = ("example.com", "email.com", "mail.com", "test.com", "random.org", "fake.co")

# Notification text (Spanish): subject prefix, body lines and closing.
SUBJECT_PREFIX = "Notificación de cambio de estado: "
BODY_GREETING = "Estimado cliente,\n\nSu pedido con ID {ID} ha cambiado al estado: {stage}.\n\n"
BODY_DETAILS = "Detalles del pedido:\n"
BODY_LINES = (
    ("- Producto: ", "product_name"),
    ("- Precio: $", "price"),
    ("- Método de pago: ", "payment_method"),
    ("- Marca de tarjeta: ", "card_brand"),
    ("- Banco: ", "bank"),
    ("- Región: ", "region"),
    ("- Dirección: ", "address"),
)
BODY_CLOSING = "\nGracias por su preferencia.\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stage_index(stage, stages=STAGES) -> Column:
    """0-based position of a stage name; NULL for unknown names."""
    m = F.create_map(*[x for i, s in enumerate(stages) for x in (F.lit(s), F.lit(i))])
    return m[_col(stage)].cast("int")


def next_stage(stage, stages=STAGES) -> Column:
    """The following stage; NULL for the last stage and unknown names."""
    pairs = list(zip(stages[:-1], stages[1:]))
    if not pairs:
        return F.lit(None).cast("string")
    m = F.create_map(*[F.lit(x) for p in pairs for x in p])
    return m[_col(stage)]


def float_text(x) -> Column:
    """A double as the shortest text that reads back to it.

    Whole numbers end in '.0'; plain notation for 1e-4 <= |x| < 1e16 and
    scientific ('1e-05', '1.5e+16') otherwise, as a Python-style ``repr``.
    """
    v = _col(x).cast("double")
    s = F.abs(v).cast("string")                         # Java text: '190.0', '1.2E7', '5.0E-4'
    # From 1e22 on, Java sometimes writes more digits than needed, such as 9.999999999999999E22.
    shorter = [F.format_string(f"%.{k}E", F.abs(v)) for k in (14, 15)]
    s = F.when(F.abs(v) >= 1e22, F.coalesce(*[F.when(t.cast("double") == F.abs(v), t) for t in shorter], s)).otherwise(s)
    has_e = F.instr(s, "E") > 0
    mant = F.substring_index(s, "E", 1)
    exp = F.when(has_e, F.substring_index(s, "E", -1).cast("int")).otherwise(F.lit(0))
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    # Plain rendering of a Java 'd.dddEn' value.
    int_len = exp + 1
    int_part = F.rpad(digits, int_len, "0")
    frac_part = F.substring(digits, int_len + 1, 1 << 20)
    plain_pos = F.concat(F.substring(int_part, 1, int_len), F.lit("."),
                         F.when(frac_part == "", F.lit("0")).otherwise(frac_part))
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(~has_e, s).when(exp >= 0, plain_pos).otherwise(plain_neg)
    # Scientific rendering: mantissa without a trailing '.0', exponent signed, 2+ digits.
    sci_exp = F.when(has_e, exp).otherwise(F.length(F.substring_index(s, ".", 1)) - 1)
    sci_digits = F.when(has_e, digits).otherwise(
        F.regexp_replace(F.regexp_replace(s, r"\.", ""), r"^0+|0+$", ""))
    sci_mant = F.when(F.length(sci_digits) > 1,
                      F.concat(F.substring(sci_digits, 1, 1), F.lit("."),
                               F.substring(sci_digits, 2, 1 << 20))).otherwise(sci_digits)
    sci = F.concat(sci_mant, F.lit("e"), F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(sci_exp) < 10, "0").otherwise(""), F.abs(sci_exp).cast("string"))
    a = F.abs(v)
    body = F.when((a >= F.lit(1e-4)) & (a < F.lit(1e16)) | (a == 0), plain).otherwise(sci)
    sign = F.when(F.startswith(v.cast("string"), F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    return (F.when(v.isNull(), F.lit(None))
            .when(F.isnan(v), F.lit("nan"))
            .when(v == float("inf"), F.lit("inf"))
            .when(v == float("-inf"), F.lit("-inf"))
            .otherwise(F.concat(sign, body)))


def _text(c) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def notification_subject(stage) -> Column:
    return F.concat(F.lit(SUBJECT_PREFIX), _text(stage))


def notification_body(stage) -> Column:
    """The stage-change message body; NULL fields print as 'None'."""
    head, tail = BODY_GREETING.split("{ID}")
    mid, end = tail.split("{stage}")
    parts = [F.lit(head), _text("ID"), F.lit(mid), _text(stage), F.lit(end), F.lit(BODY_DETAILS)]
    for label, field in BODY_LINES:
        value = F.coalesce(float_text(field), F.lit("None")) if field == "price" else _text(field)
        parts += [F.lit(label), value, F.lit("\n")]
    parts.append(F.lit(BODY_CLOSING))
    return F.concat(*parts)
