"""A plain-Python, one-batch-at-a-time reading of the dimension loader rules, to check the Spark plan against."""

from __future__ import annotations

from paystream.schemas import DIMENSIONS

ORDER = ["customers", "accounts", "merchants"]
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
INTS = {"customers": ["customer_id"], "accounts": ["account_id", "customer_id"], "merchants": ["merchant_id"]}


def _dedup(rows):
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r["batch_id"], r["batch_row"])):
        k = (r["batch_id"], r["batch_row"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _breaks(name, r):
    _, _, lengths = DIMENSIONS[name]
    if any(r[c] is not None and len(r[c]) > n for c, n in lengths.items()):
        return True
    return any(r[c] is not None and not INT_MIN <= r[c] <= INT_MAX for c in INTS[name])


def load(stored: dict[str, list[dict]], batches: dict[str, list[dict]]):
    """Returns (report rows, added rows per table)."""
    keys = {n: {r[DIMENSIONS[n][0]] for r in stored[n] if r[DIMENSIONS[n][0]] is not None} for n in ORDER}
    counts = {n: len(stored[n]) for n in ORDER}
    rows = {n: _dedup(batches[n]) for n in ORDER}
    ids = sorted({r["batch_id"] for n in ORDER for r in rows[n]})
    report, added = [], {n: [] for n in ORDER}
    for b in ids:
        mine = {n: [r for r in rows[n] if r["batch_id"] == b] for n in ORDER}
        ok = not any(_breaks(n, r) for n in ORDER for r in mine[n])
        new = {}
        for n in ORDER:
            key = DIMENSIONS[n][0]
            given = [r[key] for r in mine[n] if r[key] is not None]
            nxt = max([*keys[n], *given, 0]) + 1
            seen, out = set(), []
            for r in mine[n]:
                r = dict(r)
                if r[key] is None:
                    r[key] = nxt
                    nxt += 1
                elif r[key] in keys[n] or r[key] in seen:
                    continue
                seen.add(r[key])
                out.append(r)
            new[n] = out
        present = keys["customers"] | {r["customer_id"] for r in new["customers"]}
        if any(r["customer_id"] is not None and r["customer_id"] not in present for r in new["accounts"]):
            ok = False
        if ok:
            for n in ORDER:
                key = DIMENSIONS[n][0]
                keys[n] |= {r[key] for r in new[n]}
                counts[n] += len(new[n])
                added[n] += [{**r, "source_batch_id": b} for r in new[n]]
        report.append(
            {
                "batch_id": b,
                "outcome": "applied" if ok else "rejected",
                **{f"{n}_added": len(new[n]) if ok else 0 for n in ORDER},
                **{f"{n}_total": counts[n] for n in ORDER},
            }
        )
    return report, added
