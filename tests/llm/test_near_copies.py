"""Fingerprints, anchors and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tariffscope.llm import simhash
from tariffscope.llm.components import connected_components


def _plain_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_roots(links: list[tuple[int, int]]) -> dict[int, int]:
    root = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_fingerprints(documents, odd_rows):
    rows = simhash.fingerprints(documents(odd_rows)).select("text", "fingerprint").collect()
    short = [r for r in rows if len(r["text"] or "") < 1000]
    assert [r["fingerprint"] % 2**64 for r in short] == [_plain_fingerprint(r["text"]) for r in short]


def test_links_of_fingerprints(spark):
    """Clusters of changed bits: chains, rings around a centre, and lone values."""
    draw = random.Random(5)
    prints = set()
    for _ in range(40):
        at = draw.getrandbits(64)
        prints.add(at)
        for _ in range(draw.choice([0, 1, 40])):
            for bit in draw.sample(range(64), draw.choice([1, 2, 3, 4])):
                at ^= 1 << bit
            prints.add(at)
    values = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    wanted = _plain_roots([(int(a), int(b)) for a, b in values.view(np.int64)[np.argwhere(near)]])
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.near_fingerprints(frame)
    assert all((r["a"] % 2**64 ^ r["b"] % 2**64).bit_count() <= 3 for r in links.collect())
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in wanted} == wanted


def test_every_near_half_shares_an_anchor():
    halves = np.random.default_rng(3).integers(0, 1 << 32, 50)
    near = np.concatenate([halves, *[halves ^ (1 << bit) for bit in range(32)]])
    rows, anchor, home = simhash.anchors(near)
    met = {(r % 50, a) for r, a in zip(rows.tolist(), anchor.tolist()) if r >= 50}
    for row, value in zip(rows[home].tolist(), anchor[home].tolist()):
        assert row >= 50 or (row, value) in met
    assert np.bincount(rows).max() <= 16


def test_near_copies(documents, odd_rows):
    draw = random.Random(1)
    words = [f"w{draw.randrange(10**6)}" for _ in range(3000)]
    changed = [*words[:1500], "other", *words[1501:]]
    rows = odd_rows + [(20, " ".join(words)), (21, " ".join(changed)), (22, " ".join(reversed(words)))]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(rows)).collect()}
    assert found[21] == 20 and found[22] == 22
    assert found[1] == found[2] == found[3] == 1 and found[5] == 4
    assert simhash.near_duplicates(documents(rows)).count() == len(rows)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
