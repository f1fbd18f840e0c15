"""Connected components of long chains."""

from __future__ import annotations

import random

from tracewise.operators import components


def test_long_chains_take_few_rounds(spark, monkeypatch):
    written = []
    stored = components.stored
    monkeypatch.setattr(components, "stored", lambda df, job: written.append(job) or stored(df, job))
    nodes = list(range(-600, 600))
    random.Random(1).shuffle(nodes)
    chains = nodes[:900], nodes[900:]
    links = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])]
    got = {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(node, min(chain)) for chain in chains for node in chain}
    assert len(written) < 30
