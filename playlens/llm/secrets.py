"""Credential scanning: sure patterns, plus weak ones that only count together.

Passwords, access keys and long hexadecimal strings are reported wherever they
occur. Account names, short passwords and service addresses are common in
harmless text; they are reported when an identifier and a secret stand within
the same scope, as they do where a complete login was pasted. The interval join
behind that runs inside each row: parts are sorted by position, and since parts
of a kind cannot overlap, only a fixed number of neighbours can be in scope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.columns import bind

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ACCOUNT = r"""(?i:\b(user|username|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})"""
ENDPOINT = r"[A-Za-z][A-Za-z0-9+]{1,15}://[A-Za-z0-9.:/_-]{3,}"
ASSIGNED_CHARS = 12
SHORT_ASSIGNED_CHARS = 6
SCOPE_CHARS = 200
REDACTED = "[secret]"

KINDS = ("assign", "access", "hex", "short", "account", "endpoint")
_IDENTIFIERS, _SECRETS = (1, 4), (0, 2, 3)
_SHORTEST_PART = 6
_SPAN = "struct<start:int,kind:int,end:int,chars:int>"


def _spans(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Leftmost matches without overlap: start, kind, end (in code points), and the length of ``group``.

    The text is cut after every match; a piece's length then gives the position.
    ``\\G`` keeps the search behind the last match from starting anew at every character.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"(?s)\G.*?(?:{pattern})"), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def add(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(
            (end - F.length(F.regexp_extract(piece, pattern, 0))).alias("start"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.length(F.regexp_extract(piece, pattern, group)).alias("chars"),
        )
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    return F.aggregate(pieces, start, add, lambda state: state["found"])


def _parts(text: Column) -> Column:
    """All candidate parts of a text, by position and kind; a cheap test skips the search where nothing can match."""
    none = F.array().cast(f"array<{_SPAN}>")
    assigns = F.contains(text, F.lit(":")) | F.contains(text, F.lit("="))
    assigned = bind(
        F.when(assigns & text.rlike(ASSIGNMENT), _spans(text, ASSIGNMENT, 0, 2)).otherwise(none),
        lambda found: F.transform(
            F.filter(found, lambda s: s["chars"] >= SHORT_ASSIGNED_CHARS),
            lambda s: s.withField("kind", F.when(s["chars"] >= ASSIGNED_CHARS, 0).otherwise(3)),
        ),
    )
    return F.array_sort(
        F.concat(
            assigned,
            F.when(F.contains(text, F.lit("AKIA")), _spans(text, ACCESS_KEY, 1)).otherwise(none),
            F.when(text.rlike(HEX), _spans(text, HEX, 2)).otherwise(none),
            F.when(assigns & text.rlike(ACCOUNT), _spans(text, ACCOUNT, 4)).otherwise(none),
            F.when(F.contains(text, F.lit("://")), _spans(text, ENDPOINT, 5)).otherwise(none),
        )
    )


def _linked(parts: Column, scope: int) -> Column:
    """Sure parts, and weak ones with an identifier and a secret in scope."""
    reach = len(KINDS) * (scope // _SHORTEST_PART + 1)

    def complete(part: Column, i: Column) -> Column:
        low = F.greatest(i - reach, F.lit(0))
        near = F.filter(F.slice(parts, low + 1, F.lit(2 * reach + 1)), lambda o: F.abs(o["start"] - part["start"]) <= scope)
        return bind(near, lambda n: F.exists(n, lambda o: o["kind"].isin(*_IDENTIFIERS)) & F.exists(n, lambda o: o["kind"].isin(*_SECRETS)))

    return F.filter(parts, lambda part, i: (part["kind"] < 3) | complete(part, i))


def find_secrets(docs: DataFrame, scope: int = SCOPE_CHARS, column: str = "secrets") -> DataFrame:
    """``docs`` with a column ``secrets``, or named otherwise by ``column``: array of (start, kind, end, chars), by position, then kind.

    ``kind`` indexes ``KINDS``; positions count code points, the end exclusive.
    ``docs`` has ``text``; its other columns are kept, but for one that already has
    that name, which is replaced. A null or empty text has no secrets. Rows are
    judged one by one, so repeated rows get equal results.
    """
    found = bind(_parts(F.coalesce("text", F.lit(""))), lambda parts: F.when(F.size(parts) == 0, parts).otherwise(_linked(parts, scope)))
    return docs.withColumn(column, found)


def redact_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; overlapping ones become one.

    All columns and rows are kept, repeated ones too. A null text stays null, an
    empty table stays empty.
    """
    text, found = F.col("text"), "secrets"
    while found in map(str.lower, docs.columns):
        found += "_found"

    def cut(state: Column, span: Column) -> Column:
        ahead = span["start"] >= state["at"]
        between = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], F.when(ahead, between).otherwise("")).alias("out")
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(found, begin, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    columns = [F.when(F.size(found) > 0, clean).otherwise(text).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return find_secrets(docs, scope, found).select(*columns)


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the sure kinds, a digest of them, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_joined(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
