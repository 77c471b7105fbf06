"""The storage inventory in plain Python: one object after the other, from what each kind means."""

from __future__ import annotations

import os

import duckdb


def load(folder: str) -> dict[str, list[dict]]:
    """All tables of a folder as lists of rows."""
    con = duckdb.connect()
    return {f[:-8]: con.execute(f"SELECT * FROM read_parquet('{folder}/{f}')").df().astype(object).where(
        lambda d: d.notna(), None).to_dict("records") for f in os.listdir(folder) if f.startswith(("sys", "partition_"))}


def _objects(cat: dict[str, list[dict]]):
    """Each stored object as (kind, table, partition, name that the partition must have, own name)."""
    tables = {t["tabid"]: t for t in cat["systables"]}
    for t in cat["systables"]:
        if t["tabid"] > 99 and t["tabtype"] == "T" and t["partnum"]:
            yield "T", t["tabid"], t["partnum"], None, None
    detached: dict[int, set] = {}
    for f in cat["sysfragments"]:
        detached.setdefault(f["tabid"], set()).add(f["indexname"])
        if f["fragtype"] == "T" and f["tabid"] in tables:
            yield "TF", f["tabid"], f["partn"], None, None
        if f["fragtype"] == "I" and f["tabid"] > 99 and f["strategy"] and f["indexname"] is not None:
            yield "I" if f["strategy"] == "I" else "IF", f["tabid"], f["partn"], f["indexname"], None
    for i in cat["sysindices"]:
        listed = detached.get(i["tabid"], set())
        unlisted = not listed or None not in listed | {i["idxname"]} and i["idxname"] not in listed
        if i["tabid"] > 99 and i["tabid"] in tables and unlisted:
            yield "IA", i["tabid"], tables[i["tabid"]]["partnum"], None, (i["idxname"],)


def inventory(cat: dict[str, list[dict]]) -> set[tuple]:
    """Rows of the inventory in its column order."""
    blobs = {c["tabid"] for c in cat["syscolumns"] if c["coltype"] in (41, 297) and c["extended_id"] in (10, 11)}
    units = {}  # per partition: name row, statistics row and space of each pair of them
    for p in cat.get("partitions", ()):
        units.setdefault(p["partnum"], []).append((p, p, p["dbspace"]))
    stats = {}
    for s in cat.get("systabinfo", ()):
        stats.setdefault(s["ti_partnum"], []).append(s)
    spaces = {s["partnum"]: s["dbspace"] for s in cat.get("partition_spaces", ())}
    for n in cat.get("systabnames", ()):
        units.setdefault(n["partnum"], []).extend((n, s, spaces.get(n["partnum"])) for s in stats.get(n["partnum"], ()))
    found = set()
    for kind, table, part, wanted, own in _objects(cat):
        for n, s, space in units.get(part, ()):
            if wanted is not None and n["tabname"] != wanted:
                continue
            pages = {"T": s["ti_npdata"], "I": s["ti_npused"]}[kind[0]] - (s["ti_npdata"] if kind == "IA" else 0)
            found.add((own[0] if own else n["tabname"], table, space, part, n["dbsname"], kind,
                       pages * s["ti_pagesize"] // 1024, s["ti_nextns"],
                       "S" if kind[0] == "T" and table in blobs else "N"))
    return found
