"""Find personal data by patterns, and more of it by the contexts those patterns share.

Fixed patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  They are the
seeds of a search for identifiers in other forms: the two words before a seed make a lexical
pattern, and other texts with digits or an "@" in the same place are candidates.  Patterns and
instances form a graph that is scored in turns: a pattern is trusted if many different known
identifiers, and little else, follow it; an instance becomes known if trusted patterns
introduce it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.groups import stored

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its start fails from every later digit, so only starts are tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OTHER = re.compile(r"(?<!\S)(?=\S{0,40}[0-9@])\S{1,40}(?!\S)")
_LETTER = re.compile(r"[^\W\d_]|@")
_WORDS_BEFORE = re.compile(r"(\S+)\s+(\S+)\s+$")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    """Checksum of card numbers: every second digit from the right counts double."""
    total = sum(map(int, number[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, in linear time: each "@" is read backwards to the start of its name."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """All pattern matches as (kind, start, end) in code points, by start and then kind."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _context(text: str, start: int) -> str | None:
    """The two words before a position, in lower case; None if there are fewer."""
    before = _WORDS_BEFORE.search(text[max(0, start - 80):start])
    return f"{before[1]} {before[2]}".lower() if before else None


def _candidates(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Texts of 6 to 40 characters with a digit or "@", outside the spans ``taken``.

    Groups of digits after single white space belong to the text before them, as in grouped account numbers.
    """
    start = end = -2
    for m in _OTHER.finditer(text):
        if any(a < m.end() and m.start() < b for a, b in taken):
            continue
        if m.start() == end + 1 and m.end() - start <= 40 and not _LETTER.search(m[0]):
            end = m.end()
            continue
        if end - start >= 6:
            yield start, end
        start, end = m.span()
    if end - start >= 6:
        yield start, end


def mentions(text: str, spans: list[Span]) -> list[dict]:
    """Known and possible identifiers with their contexts."""
    rows = [dict(kind=k, start=a, end=b, value=text[a:b].lower(), context=_context(text, a)) for k, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    rows += [dict(kind=None, start=a, end=b, value=text[a:b].lower(), context=_context(text, a)) for a, b in _candidates(text, taken)]
    return [r for r in rows if r["context"]]


_MENTION = "struct<kind:string,start:int,end:int,value:string,context:string>"


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for i, text in zip(batch["id"], batch["text"]):
            spans = base_spans(text) if text else []
            kinds = [s[0] for s in spans]
            base = written(spans)
            rows.append((i, *(kinds.count(k) for k in KINDS), hashlib.sha256(base.encode()).hexdigest(), base,
                         mentions(text, spans) if text else []))
        yield pd.DataFrame(rows, columns=["id", *KINDS, "sha", "base", "mentions"])


def discovered(found: DataFrame, rounds: int = 2, support: int = 10, trust: float = 0.8) -> DataFrame:
    """Mentions (id, kind, start, end) that trusted contexts introduce.

    A context is trusted for a kind if at least ``support`` different known values of that kind
    follow it, and they are at least the share ``trust`` of all values that do.
    """
    known = found.where("kind is not null").select("value", "kind").distinct()
    for _ in range(rounds):
        graph = (found.select("context", "value").distinct().join(known, "value", "left")
                 .groupBy("context", "kind").agg(F.count(F.lit(1)).alias("values")))
        total = graph.groupBy("context").agg(F.sum("values").alias("total"))
        patterns = (graph.where(F.col("kind").isNotNull() & (F.col("values") >= support)).join(total, "context")
                    .where(F.col("values") >= trust * F.col("total")).select("context", F.col("kind").alias("found_kind")))
        new = (found.where("kind is null").join(patterns, "context")
               .groupBy("value").agg(F.mode("found_kind", True).alias("kind")))
        known = stored(known.unionByName(new.join(known.select("value"), "value", "left_anti")), "identifiers")
    return found.where("kind is null").drop("kind").join(known, "value").select("id", "kind", "start", "end")


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Personal data in every text.

    Returns one row per input row: the id, the numbers of pattern matches ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``base_sha256`` of those matches as text, and ``spans``: all spans as
    ``kind:start:end``, the discovered ones included.  Positions count code points; null texts are empty.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scanned = stored(texts.mapInPandas(_scan, "id long, " + ", ".join(f"{k} long" for k in KINDS)
                                       + f", sha string, base string, mentions array<{_MENTION}>"), "personal-data")
    more = discovered(scanned.select("id", F.explode("mentions").alias("m")).select("id", "m.*"), **options)
    more = more.groupBy("id").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    order = F.array(*map(F.lit, KINDS))
    parts = F.transform(F.filter(F.split("base", ","), lambda s: s != ""), lambda s: F.struct(
        F.split(s, ":")[1].cast("int").alias("start"), F.array_position(order, F.split(s, ":")[0]).alias("turn"), s.alias("text")))
    added = F.transform("more", lambda m: F.struct(
        m["start"].alias("start"), F.array_position(order, m["kind"]).alias("turn"),
        F.concat_ws(":", m["kind"], m["start"].cast("string"), m["end"].cast("string")).alias("text")))
    every = F.array_join(F.transform(F.array_sort(F.concat(parts, added)), lambda s: s["text"]), ",")
    return (scanned.join(more, "id", "left")
            .select(F.col("id").alias(id_column), *[F.col(k).alias(f"n_{k}") for k in KINDS], F.col("sha").alias("base_sha256"),
                    F.when(F.col("more").isNull(), F.col("base")).otherwise(every).alias("spans")))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
