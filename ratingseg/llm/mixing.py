"""Sample a corpus so that sources, languages and topics get target weights.

Token totals per (source, language, topic) cell are raked by iterative
proportional fitting: the cell weights are scaled to one axis' targets after
another until all three hold.  Documents are then drawn with the probability
that brings their cell to its fitted weight.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingseg.functions.joins import broadcast_if_small
from ratingseg.llm.tables import literal_rows, save, text_of, without

AXES = ("source", "lang", "topic")


def text_form(text: str = "text") -> Column:
    """A topic for corpora without topic labels: what kind of text this is."""
    body = text_of(text)
    return (
        F.when(body.contains(" | "), "table")
        .when(F.length(body) < 500, "note")
        .when(F.length(body) < 5000, "article")
        .otherwise("longread")
    )


def count_tokens(text: str = "text") -> Column:
    """Blank-separated tokens, at least 1."""
    body = text_of(text)
    return (F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit(""))) + 1).cast("long")


def rake(cells: dict[tuple, float], targets: list[dict], rounds: int = 50, tolerance: float = 1e-6) -> dict[tuple, float]:
    """Cell weights whose sums along each axis follow `targets` (shares that sum to 1)."""
    total = sum(cells.values()) or 1.0
    weights = {cell: value / total for cell, value in cells.items()}
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(targets):
            sums = defaultdict(float)
            for cell, weight in weights.items():
                sums[cell[axis]] += weight
            worst = max([worst, *(abs(target.get(level, 0.0) - s) for level, s in sums.items())])
            weights = {c: w * target.get(c[axis], 0.0) / sums[c[axis]] if sums[c[axis]] else 0.0 for c, w in weights.items()}
        if worst < tolerance:
            break
    return weights


def sampling_rates(cells: dict[tuple, float], weights: dict[tuple, float], keep_share: float) -> dict[tuple, float]:
    """Probabilities up to 1 in proportion to weight / tokens that keep `keep_share` of all tokens."""
    total = sum(cells.values())
    ratio = {c: weights[c] / cells[c] if cells[c] else 0.0 for c in cells}
    low, high = 0.0, 1.0 / min([r for r in ratio.values() if r > 0], default=1.0)
    for _ in range(60):
        scale = (low + high) / 2
        kept = sum(min(1.0, scale * ratio[c]) * cells[c] for c in cells)
        low, high = (scale, high) if kept < keep_share * total else (low, scale)
    return {c: min(1.0, high * ratio[c]) for c in cells}


def _local_rates(totals: DataFrame, targets: dict[str, dict[str, float]], temper: float, keep_share: float) -> DataFrame:
    """Every cell's probability, for a table of cells that the driver can hold."""
    cells = {tuple(r[a] for a in AXES): float(r["tokens"]) for r in totals.collect()}
    wanted = []
    for i, axis in enumerate(AXES):
        shares = defaultdict(float)
        for cell, value in cells.items():
            shares[cell[i]] += value
        target = targets.get(axis) or {k: (v / sum(shares.values())) ** temper for k, v in shares.items()}
        present = sum(target.get(k, 0.0) for k in shares) or 1.0
        wanted.append({k: target.get(k, 0.0) / present for k in shares})
    rates = sampling_rates(cells, rake(cells, wanted), keep_share)
    return literal_rows(
        totals.sparkSession,
        [dict(zip(AXES, c, strict=True)) | {"probability": p} for c, p in rates.items()],
        ", ".join(f"{a}: string" for a in AXES) + ", probability: double",
    )


def _wanted_shares(totals: DataFrame, axis: str, target: dict[str, float] | None, temper: float) -> DataFrame:
    """`axis` and `share` for every level that occurs; shares sum to 1."""
    levels = totals.groupBy(axis).agg(F.sum("tokens").cast("double").alias("share"))
    if target:
        given = literal_rows(totals.sparkSession, [{axis: k, "share": v} for k, v in target.items()], f"{axis}: string, share: double")
        levels = save(levels.select(axis).join(given, axis, "left").fillna(0.0, ["share"]), "mix-targets")
    else:
        levels = save(levels.withColumn("share", F.pow("share", F.lit(temper))), "mix-targets")
    present = levels.agg(F.sum("share")).first()[0] or 1.0
    return levels.withColumn("share", F.col("share") / present)


def _distributed_rates(
    totals: DataFrame, targets: dict[str, dict[str, float]], temper: float, keep_share: float, rounds: int = 50, tolerance: float = 1e-6
) -> DataFrame:
    """The same as `_local_rates` for any number of cells; each round of raking is stored."""
    wanted = {axis: _wanted_shares(totals, axis, targets.get(axis), temper) for axis in AXES}
    total = float(totals.agg(F.sum("tokens")).first()[0])
    weights = totals.withColumn("weight", F.col("tokens") / total)
    for _ in range(rounds):
        worst = 0.0
        for axis in AXES:
            sums = weights.groupBy(axis).agg(F.sum("weight").alias("sum"))
            factors = save(sums.join(wanted[axis], axis), "mix-factors")
            worst = max(worst, factors.agg(F.max(F.abs(F.col("share") - F.col("sum")))).first()[0])
            factor = F.when(F.col("sum") > 0, F.col("share") / F.col("sum")).otherwise(0.0)
            weights = weights.join(broadcast_if_small(factors.select(axis, factor.alias("factor"))), axis)
            weights = weights.withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        weights = save(weights, "mix-weights")
        if worst < tolerance:
            break
    # cells kept whole leave the rest of the tokens to the others, which may then have to be kept whole too
    scale = keep_share * total
    while True:
        whole = F.col("weight") * scale >= F.col("tokens")
        full, rest = weights.agg(F.sum(F.when(whole, F.col("tokens")).otherwise(0)), F.sum(F.when(whole, 0.0).otherwise(F.col("weight")))).first()
        larger = (keep_share * total - full) / rest if rest > 0 else scale
        if larger <= scale * (1 + 1e-9):
            break
        scale = larger
    return weights.select(*AXES, F.least(F.lit(1.0), F.col("weight") * scale / F.col("tokens")).alias("probability"))


def mixing_rates(
    docs: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    temper: float = 0.8,
    keep_share: float = 0.75,
    max_local_cells: int = 20_000,
    seed: int = 17,
    text: str = "text",
    topic: Column | None = None,
) -> DataFrame:
    """Adds `topic`, `tokens`, `probability` and `sampled` to every document.

    `targets` gives shares per axis; an axis without targets gets its own
    token shares raised to `temper` and rescaled, which lifts small levels.
    Every level has a weight of its own.  More than `max_local_cells` cells
    are fitted as a distributed table.  Levels given no target weight are
    never sampled.  Cells that fall short of their weight are kept whole.

    Null sources and languages are levels of their own.  The draw depends on
    id, text and `seed` alone.  The topic is `topic`, else the documents' own
    column of that name, else the form of the text.  Other columns named like
    the added ones are replaced.
    """
    if topic is None and "topic" in map(str.lower, docs.columns):
        topic = F.col("topic")
    docs = without(docs, "tokens", "probability", "sampled", *[f"_{a}" for a in AXES])
    rows = docs.withColumns({"topic": text_form(text) if topic is None else topic, "tokens": count_tokens(text)})
    level = {a: F.coalesce(F.col(a).cast("string"), F.lit("(none)")) for a in AXES}
    totals = save(rows.groupBy(*[level[a].alias(a) for a in AXES]).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    renamed = {a: f"_{a}" for a in AXES}
    if totals.count() <= max_local_cells:
        table = F.broadcast(_local_rates(totals, targets or {}, temper, keep_share).withColumnsRenamed(renamed))
    else:
        rates = save(_distributed_rates(totals, targets or {}, temper, keep_share), "mix-rates")
        table = broadcast_if_small(rates.withColumnsRenamed(renamed))
    keys = list(renamed.values())
    rows = rows.withColumns({renamed[a]: level[a] for a in AXES})
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 40)) / float(1 << 40)
    return rows.join(table, keys, "left").drop(*keys).withColumn("sampled", draw < F.col("probability"))
