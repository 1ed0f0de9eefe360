"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything runs as Spark expressions over whole texts. The places of all matches of a
pattern follow from the lengths of the pieces between them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` consumes each run of characters once, with possessive groups and starts
    only where a run begins or the last match ended, so that it takes linear time on
    texts without white space. ``hint`` is a cheap test of the whole text. ``valid``
    is SQL over a match ``m``. ``context`` holds words that make a match likelier.
    """

    name: str
    pattern: str
    hint: str
    valid: str
    context: str
    score: float


DIGITS = "regexp_replace(m, '[^0-9]', '')"
LUHN = f"""aggregate(transform(split(reverse({DIGITS}), ''), (d, i) ->
    CASE WHEN i % 2 = 0 THEN int(d) WHEN d > '4' THEN 2 * int(d) - 9 ELSE 2 * int(d) END), 0, (a, d) -> a + d) % 10 = 0"""
PLAIN = "upper(replace(m, ' ', ''))"
MOD97 = f"""aggregate(split(concat(substring({PLAIN}, 5), left({PLAIN}, 4)), ''), 0,
    (a, c) -> CASE WHEN c BETWEEN '0' AND '9' THEN (a * 10 + int(c)) % 97 ELSE (a * 100 + ascii(c) - 55) % 97 END,
    a -> a = 1)"""

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", "true", "mail|contact|write|kontakt|correo|courriel", 0.8),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
         ".", "forall(split(m, '[.]'), p -> length(trim(LEADING '0' FROM p)) <= 3 AND int(right(p, 3)) <= 255)",
         "ip|host|server|login|address", 0.5),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         "", f"length({DIGITS}) BETWEEN 12 AND 19 AND {LUHN}", "card|visa|credit|pay|karte|carte|tarjeta", 0.6),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "+", f"length({DIGITS}) BETWEEN 9 AND 15", "phone|call|tel|mobile|fax|anruf", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "", f"length({PLAIN}) BETWEEN 15 AND 34 AND {MOD97}", "iban|bank|account|konto|compte|cuenta", 0.9),
)
BASE_KINDS = ("email", "ip", "card", "phone")
SPAN = "array<struct<start: int, kind_no: int, end: int, kind: string, score: double>>"


def totals_before(lengths: str, block: int = 64) -> str:
    """SQL for the sum of all elements before each one of an int array.

    Sums of blocks come first, so that long arrays don't cost the square of their length.
    """
    total = "aggregate({}, 0, (a, x) -> a + x)".format
    blocks = f"transform(sequence(0, (size({lengths}) - 1) div {block}), b -> slice({lengths}, b * {block} + 1, {block}))"
    return f"""transform(transform(array({blocks}), bs -> struct(bs, transform(bs, b -> {total('b')}) AS sums)), t ->
        flatten(transform(t.bs, (part, i) -> transform(array({total('slice(t.sums, 1, i)')}), base ->
            transform(part, (x, j) -> base + {total('slice(part, 1, j)')}))[0])))[0]"""


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``found``, the spans in order of start and kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``
    between 0 and 1. Matches of a kind don't overlap; those of different kinds may. A
    match that fails its checksum or its bounds is dropped. Null texts count as empty.
    """
    out = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    for n, kind in enumerate(KINDS):
        wanted = F.contains("_text", F.lit(kind.hint)) if kind.hint else F.col("_text").rlike("[0-9]")
        pattern = F.lit(kind.pattern)
        out = out.withColumn(f"_hits{n}", F.when(wanted, F.regexp_extract_all("_text", pattern, F.lit(0))))
        out = out.withColumn(f"_gaps{n}", F.when(F.size(f"_hits{n}") > 0, F.split("_text", kind.pattern, -1)))
    out = out.drop("_text")
    for n, kind in enumerate(KINDS):
        lengths = F.expr(f"transform(_hits{n}, (h, i) -> length(_gaps{n}[i]) + length(h))")
        out = out.withColumn(f"_lengths{n}", F.when(F.size(f"_hits{n}") > 0, lengths))
        out = out.withColumn(f"_before{n}", F.expr(totals_before(f"_lengths{n}")))
        out = out.withColumn(f"_spans{n}", _spans(n, kind))
        out = out.drop(f"_hits{n}", f"_gaps{n}", f"_lengths{n}", f"_before{n}")
    every = F.concat(*[F.coalesce(F.col(f"_spans{n}"), F.expr(f"CAST(array() AS {SPAN})")) for n in range(len(KINDS))])
    return out.select(id_col, F.array_sort(every).alias("found"))


def _spans(n: int, kind: Kind) -> Column:
    hits, gaps = f"_hits{n}", f"_gaps{n}"
    near = f"lower(concat(right({gaps}[i], {CONTEXT_CHARS}), ' ', left({gaps}[i + 1], {CONTEXT_CHARS})))"
    start = f"_before{n}[i] + length({gaps}[i])"
    return F.expr(f"""filter(transform({hits}, (m, i) ->
        CASE WHEN {kind.valid} THEN struct(
            {start} AS start, {n} AS kind_no, {start} + length(m) AS end, '{kind.name}' AS kind,
            least(1.0D, {kind.score}D + CASE WHEN {near} RLIKE '{kind.context}' THEN 0.2D ELSE 0.0D END) AS score)
        END), s -> s IS NOT NULL)""")


def span_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each base kind and the spans as text, for every document.

    ``base_sha256`` is the SHA-256 of the base kinds' spans, written ``kind:start:end``
    and joined by commas; ``spans`` is that list over all kinds.
    """
    names = ", ".join(f"'{k}'" for k in BASE_KINDS)
    listed = "array_join(transform({}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')".format
    found = find_personal_data(docs, id_col, text_col)
    counts = [F.expr(f"size(filter(found, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select(
        id_col, *counts, F.sha2(F.expr(listed(f"filter(found, s -> s.kind IN ({names}))")).cast("binary"), 256)
        .alias("base_sha256"), F.expr(listed("found")).alias("spans"), F.col("found.score").alias("scores"))
