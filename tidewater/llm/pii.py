"""Personal data in texts: patterns propose spans, validators and checksums
confirm them, and words nearby raise or lower the score of the weaker kinds.

Everything is a column expression, so a scan of the corpus needs no shuffle
and no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.columns import once, totals_before
from tidewater.sources.tables import read_table

#: Separates matches from the text between them. The patterns match ASCII
#: only, so a text's own marker can be replaced by another character of the
#: same length without changing any match or position.
_MARK, _OTHER = "\ue000", "\ufffd"
#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 60
#: Spans below this score are dropped.
MIN_SCORE = 0.6
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """True when a string of digits passes the Luhn check."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 1, F.translate(d, "123456789", "246813579")).otherwise(d).cast("int"),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """True when an international account number leaves remainder 1 modulo 97
    (first four characters moved to the end, letters read as 10 to 35)."""
    moved = F.split(F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4)), "")
    values = F.transform(F.filter(moved, lambda c: c != ""), lambda c: F.instr(F.lit(_ALPHABET), c) - 1)
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def _ip_valid(span: Column) -> Column:
    # A part too long for the cast is null and fails the comparison.
    parts = F.transform(F.split(span, r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)"), F.lit(256)))
    return F.array_max(parts) <= 255


def _card_valid(span: Column) -> Column:
    return once(_digits(span), lambda d: F.length(d).between(14, 19) & luhn_valid(d))


def _phone_valid(span: Column) -> Column:
    return F.length(_digits(span)).between(10, 15)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``score`` is what a confirmed match earns by itself; a ``context`` word
    close by adds ``0.4``. Texts without the character in ``needs`` (or without
    any digit) are not searched, as they can't match. Quantifiers are possessive and a match may only
    start where a run of its characters starts (or the last match ended), so
    no text makes the search go back over what it has read.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    needs: str = "digit"


_LOCAL = "[A-Za-z0-9._%+-]"
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda s: F.lit(True), needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _ip_valid),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card_valid),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_valid, needs="+"),
)
CONTEXT_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}){2,7}+(?: [A-Z0-9]{1,3})?+)(?![A-Za-z0-9])",
        lambda s: mod97_valid(F.replace(s, F.lit(" "), F.lit(""))),
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        lambda s: F.lit(True),
        0.3,
        "ssn|social security|national id|tax id",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(.-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[. -])[0-9]{3}[. -][0-9]{4}(?![0-9-])",
        lambda s: F.lit(True),
        0.3,
        "phone|call|tel|mobile|fax|telefon|teléfono|téléphone",
    ),
)


def _spans(text: Column, has_digit: Column, kind: Kind, rank: int) -> Column:
    marked = F.regexp_replace(F.replace(text, F.lit(_MARK), F.lit(_OTHER)), kind.pattern, f"{_MARK}$0{_MARK}")
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>")

    def located(pieces: Column) -> Column:
        # Pieces alternate: text between matches, match, text between, ...
        starts = totals_before(F.transform(pieces, F.length))
        found = F.filter(
            F.transform(F.arrays_zip(pieces.alias("span"), starts.alias("start")), lambda p, i: F.struct(i.alias("i"), p["span"].alias("span"), p["start"].alias("start"))),
            lambda p: (p["i"] % 2 == 1) & kind.confirm(p["span"]),
        )

        def scored(p: Column) -> Column:
            end = p["start"] + F.length(p["span"])
            score = F.lit(kind.score)
            if kind.context:
                first = F.greatest(p["start"] - CONTEXT_CHARS, F.lit(0))
                near = F.substring(text, (first + 1).cast("int"), (end - first + CONTEXT_CHARS).cast("int"))
                score = score + F.when(near.rlike(rf"(?i)\b(?:{kind.context})\b"), 0.4).otherwise(0.0)
            return F.struct(
                p["start"].alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind.name).alias("kind"),
                score.cast("double").alias("score"),
            )

        return F.filter(F.transform(found, scored), lambda s: s["score"] >= MIN_SCORE)

    possible = has_digit if kind.needs == "digit" else F.contains(text, F.lit(kind.needs))
    found = once(F.split(marked, _MARK), lambda pieces: F.when(F.size(pieces) > 1, located(pieces)).otherwise(none))
    return F.when(possible, found).otherwise(none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every span of personal data, as ``(id, spans)`` with one row per input
    row. ``spans`` is an array of ``(start, rank, end, kind, score)`` sorted by
    start and then by the order of the kinds; positions count code points from
    0 and ``end`` is exclusive.

    Kinds of ``BASE_KINDS`` are kept whenever they are valid. Those of
    ``CONTEXT_KINDS`` also need a score of ``MIN_SCORE``. Spans of different
    kinds may overlap. A null text counts as empty, repeated rows are each
    reported, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col), text.alias("_text"), text.rlike("[0-9]").alias("_digit"))
    found = [_spans(F.col("_text"), F.col("_digit"), kind, rank) for rank, kind in enumerate((*BASE_KINDS, *CONTEXT_KINDS))]
    return texts.select(id_col, F.array_sort(F.concat(*found)).alias("spans"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data per document."""

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")

    found = find_personal_data(read_table(spark, folder, "documents", "doc_id", "text"))
    counts = [count(kind.name).alias(f"n_{kind.name}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
