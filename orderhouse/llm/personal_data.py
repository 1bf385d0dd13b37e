"""Find and mask personal data in whole texts with built-in expressions only.

Regular expressions propose spans; checks on the digits (Luhn for card
numbers, mod 97 for IBANs, value and length limits elsewhere) confirm them;
words near a span raise its score.  Positions count code points from 0, ends
are exclusive.  Spans of one kind never overlap, spans of two kinds may.

NULL text counts as empty and has no spans.  Repeated rows each get their own
result; an empty table gives an empty result; other columns pass through, and
a column that is already named ``spans`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]

# Possessive quantifiers and look-behinds keep the search linear in very long
# runs of letters or digits; they do not change what matches.
_LOCAL = r"A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}"
    r"(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
}
# A character that every match of the pattern holds: texts without it are
# not searched.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
# Words that make a span of that kind more likely when they stand near it.
CONTEXT = {
    "email": "mail|contact|write|address",
    "ip": "ip|host|server|address",
    "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|account|bank|transfer",
}
CONTEXT_REACH = 40
BLOCK = 256
BYTE_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _mod97(value: Column) -> Column:
    """Remainder of an IBAN's number: first four characters last, letters as
    10 to 35."""
    moved = F.concat(F.substr(value, F.lit(5)), F.substr(value, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        number = F.when(digit, F.ascii(char) - 48).otherwise(F.ascii(char) - 55)
        return (rest * F.when(digit, 10).otherwise(100) + number) % 97

    chars = F.filter(F.split(moved, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE_PART}(?:\.{BYTE_PART}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        plain = F.replace(value, F.lit(" "), F.lit(""))
        return F.length(plain).between(15, 34) & (_mod97(plain) == 1)
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind.  The pieces between matches have known
    lengths, which add up to the matches' positions; their ends hold the words
    before a match."""
    pattern = F.lit(PATTERNS[kind])
    none = F.expr("cast(array() as array<struct<from:int,kind:int,to:int,score:double>>)")
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(
        F.transform(
            F.split(text, pattern, -1),
            lambda piece: F.struct(F.length(piece).alias("size"), F.right(piece, F.lit(CONTEXT_REACH)).alias("end")),
        ).alias("gap"),
        matches.alias("value"),
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]["size"]
        end = start + F.length(part["value"])
        helped = F.lower(part["gap"]["end"]).rlike(rf"\b(?:{CONTEXT[kind]})")
        span = F.struct(
            start.alias("from"),
            F.lit(KINDS.index(kind)).alias("kind"),
            end.alias("to"),
            F.when(helped, 1.0).otherwise(0.7).alias("score"),
        )
        found = part["value"].isNotNull() & _confirmed(kind, part["value"])
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(found, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    def blocks(parts: Column) -> Column:
        """Spans of all parts.  Lists grow by copying, so each block has its own."""

        def block(done: Column, number: Column) -> Column:
            begin = F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans"))
            return F.concat(done, F.array(F.aggregate(F.slice(parts, number * BLOCK + 1, F.lit(BLOCK)), begin, step)))

        numbers = F.sequence(F.lit(0), F.floor(F.size(parts) / BLOCK).cast("int"))
        begin = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))
        return F.flatten(F.transform(F.aggregate(numbers, begin, block), lambda x: x["spans"]))

    found = F.transform(F.array(parts), blocks)[0]
    if kind in NEEDED:
        worth = F.contains(text, F.lit(NEEDED[kind]))
    else:
        worth = text.rlike("[0-9]{2}" if kind == "iban" else "[0-9]")
    return F.when(worth & text.rlike(PATTERNS[kind]), found).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: structs (from, kind, to, score) in text order;
    ``kind`` is a place in ``KINDS``."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(
        "spans", F.array_sort(F.concat(*[_spans(value, kind) for kind in KINDS]))
    )


def mask_personal_data(docs: DataFrame, text: str = "text", min_score: float = 0.0) -> DataFrame:
    """``docs`` with every span of at least ``min_score`` replaced by its kind,
    as in ``<email>``.  Overlapping spans become one placeholder."""
    found = find_personal_data(docs, text)
    value = F.col(text)

    def step(done: Column, span: Column) -> Column:
        label = F.element_at(F.array(*[F.lit(f"<{k}>") for k in KINDS]), span["kind"] + 1)
        kept = F.substr(value, done["at"] + 1, span["from"] - done["at"])
        return F.struct(
            F.greatest(done["at"], span["to"]).alias("at"),
            F.when(span["from"] >= done["at"], F.concat(done["out"], kept, label))
            .otherwise(done["out"])
            .alias("out"),
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    strong = F.filter("spans", lambda s: s["score"] >= min_score)
    masked = F.aggregate(
        strong, begin, step, lambda done: F.concat(done["out"], F.substr(value, done["at"] + 1))
    )
    return found.withColumn(text, F.when(F.size(strong) > 0, masked).otherwise(value)).select(
        *docs.columns
    )


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["from"], s["to"])
        ),
        ",",
    )


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Per document: how many addresses and numbers of each kind it holds, a
    digest of the basic kinds' spans, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))

    def count(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == place)).cast("long")

    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )
