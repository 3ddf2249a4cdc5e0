"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.
Among all rates that give every source its target number of words, entropy
balancing picks those that stay closest to one: an exponential of the
document's size, with one parameter per source and a ceiling on copies.  The
parameters solve a convex dual problem by Newton steps, each a grouped sum
over the documents.  Everything runs as built-in column expressions.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.jobs.common import write_once
from souk.llm.common import WORD_PATTERN, free_name, uniform_hash

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2
_STEEPEST = 1e9
_SHIFTS = 16


def word_count(text: Column) -> Column:
    """Words of a whole text; 0 for a null one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass
class Source:
    """One source: its words, its target, and the parameters of its rates."""

    name: str | None
    size: int
    longest: int
    mean: float
    target: float = 0.0
    tilt: float = 0.0
    shift: float = 0.0


def set_targets(sources: list[Source], weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, most: float = MOST_COPIES) -> None:
    """Deal ``share`` of all words by weight; no source gets over ``most`` times its own.

    Sources take ``weights`` in turn, in code point order, null last.  What a
    full source can't take is dealt again among the others by weight.
    """
    sources.sort(key=lambda s: (s.name is None, (s.name or "").encode("utf-8", "surrogatepass")))
    weight = [weights[i % len(weights)] for i in range(len(sources))]
    left = share * sum(s.size for s in sources)
    waiting = list(range(len(sources)))
    while waiting:
        unit = left / sum(weight[i] for i in waiting)
        full = [i for i in waiting if unit * weight[i] > most * sources[i].size]
        for i in full or waiting:
            sources[i].target = most * sources[i].size if full else unit * weight[i]
            left -= sources[i].target
        waiting = [i for i in waiting if i not in full] if full else []


def _table(spark, sources: list[Source], **columns) -> DataFrame:
    """One row per source with the given figures, as a constant relation."""
    rows = [{"mix_source": s.name, **{n: f(s) for n, f in columns.items()}} for s in sources]
    kinds = "".join(f", {n}: double" for n in columns)
    return spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(rows)), f"array<struct<mix_source: string{kinds}>>")))


def _rate(size: Column, tilt: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(tilt * size, F.lit(700.0))))


def _copies(rate: Column, shift: Column, dice: Column, most: int) -> Column:
    """A rate as whole copies: its floor, or one more where the dice allow."""
    return F.least(F.lit(most), F.floor(F.greatest(rate + shift, F.lit(0.0)) + dice)).cast("int")


def fit_tilts(cells: DataFrame, sources: list[Source], most: float,
              precision: float = 1e-6, turns: int = 60) -> None:
    """Solve for each source's ``tilt``, so that its rates add up to its target.

    ``cells`` has ``mix_source``, ``size`` and the ``n`` documents of that
    size.  Newton steps on the dual, all sources at once, halved into the
    known bracket when they leave it.  Sums are whole numbers, so the result
    does not depend on the order in which partitions arrive.
    """
    spark = cells.sparkSession
    bracket = {s.name: [-_STEEPEST, _STEEPEST] for s in sources}
    todo = []
    for s in sources:
        if s.size and s.target >= most * s.size * (1 - 1e-9):
            s.tilt = _STEEPEST
        elif s.size:
            todo.append(s)
    for _ in range(turns):
        if not todo:
            break
        state = _table(spark, todo, tilt=lambda s: s.tilt / s.mean, mean=lambda s: s.mean)
        rate = _rate(F.col("size"), F.col("tilt"), most)
        sums = (cells.join(state, cells["mix_source"].eqNullSafe(state["mix_source"]))
                .groupBy(state["mix_source"].alias("mix_source"))
                .agg(F.sum(F.round(F.col("n") * F.col("size") * rate * 64).cast("decimal(30,0)")).alias("words"),
                     F.sum(F.when(rate < most, F.round(F.col("n") * F.col("size") * F.col("size")
                                                       / F.col("mean") * rate * 64)
                                  .cast("decimal(30,0)"))).alias("slope")).collect())
        got = {r.mix_source: (float(r.words) / 64, float(r.slope or 0) / 64) for r in sums}
        for s in list(todo):
            words, slope = got[s.name]
            off, (low, high) = s.target - words, bracket[s.name]
            if abs(off) <= max(0.5, precision * s.target):
                todo.remove(s)
                continue
            low, high = (s.tilt, high) if off > 0 else (low, s.tilt)
            bracket[s.name] = [low, high]
            step = s.tilt + off / slope if slope else math.inf
            step = min(max(step, s.tilt - 4.0), s.tilt + 4.0) if slope else step
            if not low < step < high:
                # Outside the bracket, or flat: halve it, or grow towards its open end.
                step = ((low + high) / 2 if abs(low) < _STEEPEST > abs(high)
                        else s.tilt + math.copysign(max(1.0, abs(s.tilt)), off))
            if step == s.tilt or not low < step < high:
                todo.remove(s)
            else:
                s.tilt = step


def fit_shifts(sizes: DataFrame, sources: list[Source], most: int, turns: int = 8) -> None:
    """Choose each source's rounding ``shift``, so that whole copies meet its target.

    A document's dice are fixed; the shift moves all rates of a source by one
    amount, and documents flip one after another.  Several shifts are summed
    in each pass, and the nearest to the target is kept.
    """
    spark = sizes.sparkSession
    low = {s.name: -1.0 for s in sources}
    width = {s.name: 2.0 for s in sources}
    best: dict = {}
    todo = [s for s in sources if s.size]
    for _ in range(turns):
        if not todo:
            break
        state = _table(spark, todo, tilt=lambda s: s.tilt / s.mean, low=lambda s: low[s.name],
                       step=lambda s: width[s.name] / _SHIFTS)
        rate = _rate(F.col("size"), F.col("tilt"), most)
        taken = [F.sum(F.col("size") * _copies(rate, F.col("low") + k * F.col("step"), F.col("dice"), most))
                 .alias(f"t{k}") for k in range(_SHIFTS + 1)]
        sums = (sizes.join(state, sizes["mix_source"].eqNullSafe(state["mix_source"]))
                .groupBy(state["mix_source"].alias("mix_source")).agg(*taken).collect())
        got = {r.mix_source: r for r in sums}
        for s in list(todo):
            words = [got[s.name][f"t{k}"] for k in range(_SHIFTS + 1)]
            step = width[s.name] / _SHIFTS
            for k, w in enumerate(words):
                off = abs(w - s.target)
                if s.name not in best or off < best[s.name]:
                    best[s.name], s.shift = off, low[s.name] + k * step
            k = max([0, *(k for k, w in enumerate(words[:-1]) if w <= s.target)])
            low[s.name], width[s.name] = low[s.name] + k * step, step
            if best[s.name] <= 1e-4 * s.target or words[k] == words[k + 1]:
                todo.remove(s)


def mix_plan(sizes: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             most: int = MOST_COPIES) -> list[Source]:
    """Targets and rate parameters of every source.

    ``sizes`` is a stored table with ``mix_source``, ``size`` and ``dice``.
    The driver holds one row per source.
    """
    sources = [Source(r.mix_source, r.total, r.longest, max(1.0, r.total / max(1, r.n)))
               for r in sizes.groupBy("mix_source")
               .agg(F.sum("size").alias("total"), F.max("size").alias("longest"),
                    F.count_if(F.col("size") > 0).alias("n")).collect()]
    set_targets(sources, weights, share, most)
    cells = write_once(sizes.where("size > 0").groupBy("mix_source", "size")
                       .agg(F.count("*").alias("n")), "mix-cells")
    fit_tilts(cells, sources, most)
    fit_shifts(sizes, sources, most)
    return sources


def mix_sources(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
                keep: list[str] | None = None, weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """``docs`` with the number of ``copies`` that each gives to the mix.

    Also adds ``size`` (words), ``source_size`` and ``target`` (of the
    document's source).  ``keep`` names the columns to carry, all by default;
    those of the four new names are replaced.  A null source is a source of
    its own, and a text that is null or empty has no words and one copy.
    The dice depend on key and source alone, so a rerun gives the same mix.
    """
    spark = docs.sparkSession
    added = ("size", "source_size", "target", "copies")
    keep = [c for c in (keep if keep is not None else docs.columns) if c not in added]
    dice = uniform_hash(F.coalesce(docs[key].cast("string"), F.lit("")), docs[source])
    names = {n: free_name(docs, f"mix_{n}") for n in ("size", "dice", "by")}
    sized = docs.select(*[docs[c] for c in keep], word_count(docs[text]).alias(names["size"]),
                        dice.alias(names["dice"]), docs[source].cast("string").alias(names["by"]))
    if text not in keep:
        sized = write_once(sized, "mix-sizes")
    sizes = sized.select(F.col(names["by"]).alias("mix_source"), F.col(names["size"]).alias("size"),
                         F.col(names["dice"]).alias("dice"))
    sources = mix_plan(sizes if text not in keep else write_once(sizes, "mix-sizes"),
                       weights=weights, share=share, most=most)
    state = _table(spark, sources, tilt=lambda s: s.tilt / s.mean, shift=lambda s: s.shift,
                   target=lambda s: s.target, total=lambda s: float(s.size))
    size = sized[names["size"]]
    copies = _copies(_rate(size, state["tilt"], most), state["shift"], sized[names["dice"]], most)
    return (sized.join(state, sized[names["by"]].eqNullSafe(state["mix_source"]))
            .select(*[sized[c] for c in keep], size.alias("size"),
                    state["total"].cast("long").alias("source_size"), state["target"].alias("target"),
                    F.when(size > 0, copies).otherwise(1).alias("copies")))
