"""Secret scan with linking of multipart credentials, in DataFrame functions only.

Strong patterns are reported wherever they match. A credential may also lie in parts
that say little alone: who signs in, with which secret, and where. Such weak candidates are
reported only where an identifier and a secret occur within reach of each other; strong
matches count as either. An endpoint is reported with the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsense.llm.tables import read, stored, text_hash

# Patterns that count alone. A shorter assigned value is no secret but still uses up its text.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

# Patterns of the parts of a credential. Their names may follow a prefix, as in DB_USER or dbUser.
NAME = r"(?:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))"
IS = r"""["']?+\x20*+[:=]\x20*+["']?+"""
# An assigned value that ASSIGN reads in full needs no second finding.
UNREAD = rf"(?:password|passwd|secret|token|api_?key)(?={IS}(?![A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED}}}))"
PARTS = {
    "login": rf"{NAME}(?i:user(?:_?name)?|login|account|client_?id|access_?key_?id){IS}[A-Za-z0-9@._-]{{3,}}",
    "pass": rf"{NAME}(?i:pass|pwd|pin|auth|credentials?|private_?key|secret_?(?:access_?)?key|{UNREAD}){IS}[A-Za-z0-9+/_.=!@$%^&*-]{{6,}}",
    "endpoint": rf"{NAME}(?i:(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[A-Za-z0-9._-]+|(?:host|server|endpoint){IS}[A-Za-z0-9._-]{{3,}})",
}
REACH = 200  # characters between neighbouring parts of one credential, other parts not counted
PART = 256  # matches whose places are worked out together
KINDS = ("assign", "access", "hex", *PARTS)
IDENTIFIER, SECRET, ENDPOINT = 1, 2, 4  # what a part says, as bits
ROLES = {"assign": SECRET, "access": IDENTIFIER, "login": IDENTIFIER, "pass": SECRET, "endpoint": ENDPOINT}


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Array of struct(start, end, value) of a pattern's matches, in code points, end exclusive.

    Splitting by the pattern gives the gaps between the matches; gap and match lengths
    add up to the positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    rows = F.arrays_zip(gaps.alias("gap"), F.transform(found, lambda f: F.length(f)).alias("long"),
                        values.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(part: Column, start: Column) -> Column:
        return F.aggregate(
            part, F.struct(start.alias("at"), empty.alias("out")),
            lambda acc, r: F.when(r["long"].isNull(), acc).otherwise(F.struct(
                (acc["at"] + r["gap"] + r["long"]).alias("at"),
                F.concat(acc["out"], F.array(F.struct(
                    (acc["at"] + r["gap"]).alias("start"), (acc["at"] + r["gap"] + r["long"]).alias("end"),
                    r["value"].alias("value")))).alias("out"))),
            lambda acc: acc["out"])

    def place_all(rows: Column) -> Column:
        # appending copies an array, so each part fills one of its own
        parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(rows) - 1) / PART).cast("int")),
                            lambda k: F.slice(rows, k * PART + 1, PART))
        starts = F.aggregate(
            F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda n, r: n + r["gap"] + F.coalesce(r["long"], F.lit(0)))),
            F.array(F.lit(0)), lambda acc, n: F.concat(acc, F.array(F.element_at(acc, -1) + n)))
        return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), place))

    # a lambda's argument is computed once, however often it is used
    placed = F.element_at(F.transform(F.array(rows), place_all), 1)
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(empty)


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def find_parts(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, base (spans of the strong patterns) and parts (weak candidates)."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, 1), lambda m: F.length(m["value"]) >= MIN_ASSIGNED)
    return docs.select(
        "doc_id", text_hash().alias("text_hash"),
        F.sort_array(F.concat(_spans("assign", assigned), _spans("access", matches(text, ACCESS)),
                              _spans("hex", matches(text, HEX)))).alias("base"),
        F.concat(*(_spans(k, matches(text, p)) for k, p in PARTS.items())).alias("parts"))


def _role(kind: Column) -> Column:
    return F.element_at(F.array(*(F.lit(ROLES.get(k, 0)) for k in KINDS)), kind + 1)


def _placed(found: DataFrame) -> DataFrame:
    """A row per part: doc_id, text_hash, part, role and at, the characters before it that are in no part.

    Distances between these places leave out the parts themselves, however long a secret
    is. A part inside another one is the same text read twice and is left out.
    """
    roles = F.transform(F.concat("base", "parts"), lambda p: _role(p["kind"]))
    both = F.array_contains(roles, IDENTIFIER) & F.array_contains(roles, SECRET)
    parts = F.filter(F.concat("base", "parts"), lambda p: _role(p["kind"]) > 0)
    part = found.filter((F.size("parts") > 0) & both).select("doc_id", "text_hash", F.explode(parts).alias("part")).distinct()
    order = Window.partitionBy("doc_id", "text_hash").orderBy("part.start", F.desc("part.end"), "part.kind")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    free = F.greatest(F.lit(0), F.col("part.start") - F.col("covered"))
    return (part.withColumn("covered", F.coalesce(F.max("part.end").over(earlier), F.lit(0)))
            .withColumn("at", F.sum(free).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("part.end") > F.col("covered"))
            .select("doc_id", "text_hash", "part", _role(F.col("part.kind")).alias("role"), "at"))


def _with_neighbours(parts: DataFrame) -> DataFrame:
    """Add to ``known``, the roles a part is linked with, those known to parts of other roles within REACH.

    An interval join over cells of REACH characters: a part looks into its own and the
    neighbouring cells, where per role only the first and the last place matter, so the
    rows stay in proportion to the parts, however many share a cell.
    """
    parts = parts.withColumn("cell", F.floor(F.col("at") / REACH))
    cells = parts.groupBy("doc_id", "text_hash", "cell", "role", "known").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    near = cells.withColumn("cell", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)))
    left, right = parts.alias("l"), near.alias("r")
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in ("doc_id", "text_hash", "cell")]
    close = ((F.col("r.first") <= F.col("l.at") + REACH) & (F.col("r.last") >= F.col("l.at") - REACH)
             & (F.col("r.role") != F.col("l.role")))
    return (left.join(right, [*same, close]).groupBy(*(f"l.{c}" for c in ("doc_id", "text_hash", "part", "role", "at", "known")))
            .agg(F.bit_or("r.known").alias("more"))
            .withColumn("known", F.col("known").bitwiseOR(F.col("more"))).drop("more"))


def linked_parts(found: DataFrame) -> DataFrame:
    """doc_id, text_hash and linked: the weak parts of credentials with an identifier and a secret.

    The parts of a credential form a chain of neighbours in any order, so two steps reach
    from one end to the other.
    """
    known = _with_neighbours(_with_neighbours(_placed(found).withColumn("known", F.col("role"))))
    both = F.lit(IDENTIFIER | SECRET)
    return (known.filter((F.col("known").bitwiseAND(both) == both) & (F.col("part.kind") >= KINDS.index("login")))
            .groupBy("doc_id", "text_hash").agg(F.collect_list("part").alias("linked")))


def _number(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_linked.

    spans lists kind:start:end of all findings by start, then kind; base_sha256 is the
    digest of the same list of the strong patterns alone. n_linked counts the weak parts
    among them. A null text has none.
    """
    found = stored(find_parts(read(spark, tables_dir, "documents")), "parts")
    linked = linked_parts(found).withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"})
    both = found.join(linked, found["doc_id"].eqNullSafe(F.col("_doc")) & (found["text_hash"] == F.col("_hash")), "left")
    more = F.coalesce("linked", F.array().cast(linked.schema["linked"].dataType))
    return both.select("doc_id", *(_number("base", k).alias(f"n_{k}") for k in KINDS[:3]),
                       F.sha2(_text(F.col("base")), 256).alias("base_sha256"),
                       _text(F.sort_array(F.concat("base", more))).alias("spans"),
                       F.size(more).cast("long").alias("n_linked"))
