"""Quality filter with hierarchical empirical Bayes.

A document is judged by its own text and by where it comes from. The text's
evidence is its strongest markers: words, beginnings of words or traits of style
that labelled rejects have far more often than other labelled documents, either
everywhere or within a section, such as a language with few documents. (Adding up
all words would drown the few decisive ones of a long text.) The share of rejects is then estimated for every site and for every section of a
site, each pulled towards the level above it as far as its documents are few, and
combined with the evidence.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import nlargest
from itertools import accumulate, count
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import utf8
from tidewater.operators.joins import checked_broadcast
from tidewater.session import materialize
from tidewater.sources.tables import read_table

#: Labelled documents that markers are learned from, about; chosen by a hash of their id
#: where there are more. This also bounds how many markers there can be.
MAX_LABELLED = 200_000
#: The chance that a marker occurs in so many documents of a kind without being
#: tied to it is below exp(-MIN_SURPRISE).
MIN_SURPRISE = 10.0
#: Markers of a text that are added up.
STRONGEST = 3
#: Lengths of the beginnings of words that can be markers.
BEGINNINGS = range(4, 9)
#: Labelled texts are copies if all smallest hashes of a band agree.
BANDS, BAND_HASHES = 5, 5
#: Documents are rejected above this probability.
REJECT_ABOVE = 0.5

#: Odd factors, each of which puts the hashes in another order.
_FACTORS = np.random.default_rng(1).integers(0, 2**63, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = re.compile(r"[^\W\d_]+")
_SYMBOLS = re.compile(r"[^\w\s]{2,}(?=\s|$)")
_BARE = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


@lru_cache(1 << 15)
def _forms(word: str) -> tuple[str, ...]:
    """A word and its beginnings, which pool rare words of one stem. Tasks empty the
    cache when they end, because Spark keeps their Python workers for other stages."""
    return word, *{f"^{word[:n]}" for n in BEGINNINGS}


def _traits(text: str) -> set[str]:
    """How much of a text is symbols, upper case or repetition."""
    tokens = text.split()
    traits = {
        "symbols": len(_SYMBOLS.findall(text)),
        "bare": len(_BARE.findall(text)),
        "upper": sum(map(str.isupper, tokens)),
        "repeat": sum(map(eq, tokens, tokens[1:])),
    }
    return {
        f"~{name}{tenth}"
        for name, count in traits.items()
        for tenth in range(1, min(5, 10 * count // max(1, len(tokens))) + 1)
    }


def _marker_counts(texts: list[str], kinds: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Markers of ``texts`` and, for each column of ``kinds (text, kind)``, how many texts
    of that kind have them."""
    number, words, traits = defaultdict(count().__next__), [], defaultdict(lambda: np.zeros(kinds.shape[1], np.int64))
    for text, kind in zip(texts, kinds, strict=True):
        found = _words(text)
        words.append(np.fromiter(map(number.__getitem__, found), np.int64, len(found)))
        for trait in _traits(text):
            traits[trait] += kind
    names, counts = [*traits], [np.array([*traits.values()], np.int64).reshape(-1, kinds.shape[1])]
    text_of = np.repeat(np.arange(len(texts)), [len(found) for found in words])
    word_of = np.concatenate([*words, np.zeros(0, np.int64)])
    lengths = np.fromiter(map(len, number), np.int64, len(number))
    for size in (0, *BEGINNINGS):
        # A word too short for a longer beginning has had its own already.
        fresh = lengths >= (size if size > BEGINNINGS[0] else 0)
        forms = defaultdict(count().__next__)
        form = np.full(len(number), -1)
        form[fresh] = [forms[f"^{word[:size]}" if size else word] for word, new in zip(number, fresh, strict=True) if new]
        known = form[word_of] >= 0
        # A text has a beginning once, however many of its words share it.
        pairs = np.sort(text_of[known] * len(forms) + form[word_of[known]])
        text, found = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(1, len(forms)))
        names += forms
        counts.append(np.stack([np.bincount(found, kind[text], len(forms)) for kind in kinds.T], axis=1).astype(np.int64))
    return names, np.concatenate(counts)


def _copy_keys(text: bytes) -> list[int]:
    """One key per band of smallest hashes over five words in a row. Copies with a
    few changed words share a key; texts that only share a passage hardly ever do."""
    words = text.split()
    shingles = {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles))
    smallest = np.array([(hashes * factor).min() for factor in _FACTORS]).reshape(BANDS, -1)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) >> 1 for i, band in enumerate(smallest)]


def _surprise(found: Column, n: Column, share: Column) -> Column:
    """Minus the logarithm of a bound on the chance that at least ``found`` of ``n``
    documents are of a kind with this share; 0 where no more are than expected."""
    rest = F.coalesce((n - found) * F.log((n - found) / (n * (1 - share))), F.lit(0.0))
    return F.when(found > n * share, found * F.log(found / (n * share)) + rest).otherwise(0.0)


def fit_markers(labelled: DataFrame) -> dict[tuple, dict[str, float]]:
    """Log-likelihood ratios of the strongest markers, from all rows of ``labelled
    (id, text, section, poor, toxic)``: those of all sections under ``(True, None)``
    and those of one under ``(False, section)``. Poor and toxic documents have
    markers of their own; both kinds are rejects. Copies of a text count once."""
    id_field, section_field = labelled.schema["id"], labelled.schema["section"]
    id_type, section_type = id_field.dataType.simpleString(), section_field.dataType.simpleString()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([_copy_keys(text) for text in utf8(batch.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, *batch.columns[2:]], names=["id", "keys", "section", "poor", "toxic"])

    keys = labelled.mapInArrow(keyed, f"id {id_type}, keys array<long>, section {section_type}, poor boolean, toxic boolean")
    # Of copies the smallest id stays, which is the first one under all its keys.
    group = ["section", "poor", "toxic"]
    firsts = keys.withColumn("key", F.explode("keys")).groupBy("key", *group).agg(F.min("id").alias("id"))
    chosen = materialize(firsts.groupBy("id", *group).count().filter(F.col("count") >= BANDS).drop("count"), "quality")
    kinds = {"poor": F.col("poor"), "toxic": F.col("toxic"), "rejects": F.col("poor") | F.col("toxic")}
    everywhere = F.grouping("section").cast("boolean").alias("everywhere")
    sizes = chosen.rollup("section").agg(
        everywhere, F.count(F.lit(1)).alias("all_n"), *(F.sum(kind.cast("long")).alias(f"all_{name}") for name, kind in kinds.items())
    )
    sizes = materialize(sizes.filter("all_rejects between 1 and all_n - 1"), "quality")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sections = (batch.column(i).to_pylist() for i in (0, 1))
            poor, toxic = (batch.column(i).to_numpy(zero_copy_only=False).astype(bool) for i in (2, 3))
            kinds = np.stack([np.ones(len(texts), bool), poor, toxic, poor | toxic], axis=1)
            rows = defaultdict(list)
            for i, section in enumerate(sections):
                rows[section].append(i)
            for section, at in rows.items():
                names, counts = _marker_counts([texts[i] or "" for i in at], kinds[at])
                columns = [pa.array([section] * len(names), batch.schema.types[1]), pa.array(names, pa.string()), *map(pa.array, counts.T)]
                yield pa.RecordBatch.from_arrays(columns, names=["section", "marker", "n", "poor", "toxic", "rejects"])

    texts = labelled.join(checked_broadcast(chosen.select("id")), "id", "left_semi").select("text", "section", "poor", "toxic")
    counts = texts.mapInArrow(counted, f"section {section_type}, marker string, n long, poor long, toxic long, rejects long")
    counts = counts.groupingSets([["section", "marker"], ["marker"]], "section", "marker").agg(
        everywhere, *(F.sum(name).alias(name) for name in ("n", *kinds))
    )
    c, t = counts.alias("c"), checked_broadcast(sizes).alias("t")
    same = F.col("c.section").eqNullSafe(F.col("t.section")) & (F.col("c.everywhere") == F.col("t.everywhere"))
    compared = c.join(t, same).select("c.*", "all_n", *(f"all_{name}" for name in kinds))

    n, rejects, others = F.col("n"), F.col("rejects"), F.col("n") - F.col("rejects")
    surprises = [_surprise(F.col(kind), n, (F.col(f"all_{kind}") + 0.5) / (F.col("all_n") + 1)) for kind in ("poor", "toxic")]
    share = F.col("all_rejects") / F.col("all_n")
    # Two documents of average kind are added to each side.
    ratio = F.log((rejects + 2 * share) / (F.col("all_rejects") + 2)) - F.log(
        (others + 2 * (1 - share)) / (F.col("all_n") - F.col("all_rejects") + 2)
    )
    strong = compared.filter(F.greatest(*surprises) >= MIN_SURPRISE).select("everywhere", "section", "marker", ratio.alias("ratio"))
    model = defaultdict(dict)
    for r in strong.filter("ratio > 0").collect():
        model[r.everywhere, r.section][r.marker] = r.ratio
    return dict(model)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_weight(rates: DataFrame) -> float:
    """For how many documents the level above counts in a group of ``rates (n, rejects)``.
    It follows from how far the groups' shares lie apart, beyond what chance explains."""
    total = rates.agg(
        F.sum("n").alias("n"),
        F.sum("rejects").alias("rejects"),
        F.sum(F.col("rejects") ** 2 / F.col("n")).alias("squares"),
        F.count(F.lit(1)).alias("groups"),
    ).first()
    share = min(max((total.rejects or 0.0) / (total.n or 1), 1e-6), 1 - 1e-6)
    spread = (total.squares or 0.0) / (total.n or 1) - share**2 - share * (1 - share) * total.groups / (total.n or 1)
    return min(max(share * (1 - share) / max(spread, 1e-9) - 1, 1.0), 1e4)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
) -> DataFrame:
    """One row per document: ``(id, evidence, prior, p_reject, rejected)``.

    ``labels (id, quality, toxic)`` mark some documents; those of quality 0 and
    toxic ones are to be rejected, and rows without either label are left out.
    ``site_col`` and ``section_col`` name the two levels of origin, such as host
    and first path element; null is a value of its own. Null and empty texts have
    no marker. Without labels of both kinds nothing is rejected.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(site_col).alias("site"), F.col(section_col).alias("section")
    )
    poor, toxic = F.coalesce("quality", F.lit(1)) == 0, F.coalesce("toxic", F.lit(0)) == 1
    known = F.coalesce("quality", "toxic").isNotNull()
    marks = labels.filter(known).groupBy(F.col(id_col).alias("id")).agg(F.max(poor).alias("poor"), F.max(toxic).alias("toxic"))
    marks = materialize(marks, "quality")
    n = marks.count()
    sample = marks.filter(F.pmod(F.xxhash64("id"), F.lit(max(n, 1))) < MAX_LABELLED)
    model = fit_markers(rows.join(checked_broadcast(sample), "id").select("id", "text", "section", "poor", "toxic"))
    ratios = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(64)
        def known(section: object) -> tuple[dict[str, float], set[str]]:
            found = dict(ratios.value.get((True, None), {}))
            for name, value in ratios.value.get((False, section), {}).items():
                found[name] = max(value, found.get(name, 0.0))
            return found, {name.removeprefix("^")[:4] for name in found}

        def judged(text: str, section: object) -> float:
            values, starts = known(section)
            # All forms of a word begin alike, so most words need no closer look.
            groups = [_forms(word) for word in _words(text) if word[:4] in starts]
            strengths = (max((values.get(name, 0.0) for name in names), default=0.0) for names in [*groups, _traits(text)])
            return sum(nlargest(STRONGEST, strengths))

        for batch in batches:
            texts, sections = batch.column(1).to_pylist(), batch.column(3).to_pylist()
            evidence = pa.array([judged(text or "", section) for text, section in zip(texts, sections, strict=True)], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], evidence], names=["id", "site", "section", "evidence"]
            )
        _forms.cache_clear()

    types = {name: rows.schema[name].dataType.simpleString() for name in ("id", "site", "section")}
    schema = ", ".join(f"{name} {kind}" for name, kind in types.items())
    scores = materialize(rows.mapInArrow(scored, f"{schema}, evidence double"), "quality")
    if not model:
        nothing = F.lit(0.0)
        return scores.select(
            F.col("id").alias(id_col), "evidence", nothing.alias("prior"), nothing.alias("p_reject"), F.lit(False).alias("rejected")
        )

    # What evidence of this size means, measured on the labelled rows.
    scores = scores.withColumn("level", F.floor("evidence").cast("int"))
    reject = F.col("poor") | F.col("toxic")
    levels = scores.join(checked_broadcast(marks), "id").groupBy("level").agg(
        F.sum(reject.cast("int")).alias("rejects"), F.sum((~reject).cast("int")).alias("others")
    )
    by_level = {r.level: (r.rejects, r.others) for r in levels.collect()}
    rejects, others = (sum(counts[i] for counts in by_level.values()) for i in (0, 1))
    share = rejects / (rejects + others)
    highest = max(max(by_level), math.ceil(STRONGEST * max(max(found.values()) for found in model.values())))
    ratio = [
        math.log((a + share) / (rejects + 1)) - math.log((b + 1 - share) / (others + 1))
        for a, b in (by_level.get(level, (0, 0)) for level in range(highest + 1))
    ]
    # More evidence never counts for less, also at levels that few labelled rows have.
    evidence = F.element_at(F.array(*map(F.lit, accumulate(ratio, max))), F.col("level") + 1)
    scores = scores.withColumn("ratio", evidence).drop("level")

    likely = 1 / (1 + F.exp(-(F.col("ratio") + math.log(share / (1 - share)))))
    sections = materialize(
        scores.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum(likely).alias("rejects")), "quality"
    )
    sites = sections.groupBy(F.col("site").alias("s")).agg(F.sum("n").alias("site_n"), F.sum("rejects").alias("site_rejects"))
    site_weight = _prior_weight(sites.select(F.col("site_n").alias("n"), F.col("site_rejects").alias("rejects")))
    section_weight = _prior_weight(sections)
    groups = sections.join(sites, F.col("site").eqNullSafe(F.col("s"))).select(
        "s", F.col("section").alias("t"), "n", "rejects", "site_n", "site_rejects"
    )
    groups = checked_broadcast(materialize(groups, "quality"))
    placed = scores.join(groups, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))

    def posterior(rejects: str, n: str, above: Column, weight: float) -> Column:
        """The share of rejects among the other documents of a group."""
        return (F.greatest(F.col(rejects) - likely, F.lit(0.0)) + weight * above) / (F.col(n) - 1 + weight)

    site_share = posterior("site_rejects", "site_n", F.lit(share), site_weight)
    placed = placed.withColumn("prior", posterior("rejects", "n", site_share, section_weight))
    p_reject = 1 / (1 + F.exp(-(F.col("ratio") + _logit(F.col("prior")))))
    return placed.select(F.col("id").alias(id_col), "evidence", "prior", p_reject.alias("p_reject")).withColumn(
        "rejected", F.col("p_reject") > REJECT_ABOVE
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document should be rejected, and the decision."""
    return classify_quality(
        read_table(spark, folder, "documents", "doc_id", "text", "source", "lang"), read_table(spark, folder, "labels")
    )
