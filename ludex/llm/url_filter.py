"""URL filtering by prefix rules, as a sort-merge range join.

A rule names a host and the beginning of a path; it also fits all subdomains.
Turned into a key, host first and with its labels reversed, a rule is an
interval of keys: everything that begins with it.  A URL gets a key for its own
host and for each parent domain that has rules.  Keys and the ends of the
intervals are sorted together and swept once: a beginning makes its rule the
active one, an end hands back to the rule around it, and a URL takes the rule
that is active where it stands.

Busy domains are swept in several slots, each with all of the domain's rules,
so no task gets more than about a million URLs of one domain.

Defined cases: a null URL or one without ``://`` has an empty host and path,
which no rule fits; URLs without a rule get the default verdict; of rules with
the same host and path, block wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.llm.tables import read_corpus

SLOT_URLS = 1_000_000
#: Verdict, host and path prefix.
DEFAULT_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Rules as a table of verdict, host and path."""
    quoted = ", ".join("(" + ", ".join("'" + x.replace("\\", "\\\\").replace("'", "\\'") + "'" for x in rule) + ")"
                       for rule in rules)
    return spark.sql(f"SELECT * FROM VALUES {quoted} AS rules(verdict, host, path)")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    rest = F.when(F.contains(url, F.lit("://")), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (F.translate(F.regexp_extract(F.coalesce(rest, F.lit("")), "^[^/?#]*", 0), _CAPITALS, _CAPITALS.lower()),
            F.regexp_extract(F.coalesce(rest, F.lit("")), "^[^/?#]*([^?#]*)", 1))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _with_parents(rules: DataFrame) -> DataFrame:
    """Each rule with the longest other rule of its domain that its path begins with."""
    beginnings = rules.select("domain", "path", F.explode(F.expr(
        "transform(sequence(0, char_length(path)), n -> left(path, n))")).alias("outer_path")).where("outer_path != path")
    outer = rules.select("domain", F.col("path").alias("outer_path"), F.col("rule").alias("outer_rule"))
    around = (beginnings.join(outer, ["domain", "outer_path"]).groupBy("domain", "path")
              .agg(F.max_by("outer_rule", F.char_length("outer_path")).alias("around")))
    return rules.join(around, ["domain", "path"], "left")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule (host, path, verdict) for each distinct host and path that has one."""
    known = (rules.groupBy(F.translate("host", _CAPITALS, _CAPITALS.lower()).alias("host"), "path")
             .agg(F.max("verdict").alias("verdict"))
             .select(_reversed(F.col("host")).alias("domain"), "path", F.struct("host", "path", "verdict").alias("rule")))
    levels = F.expr("transform(sequence(1, size(labels)), n -> array_join(slice(labels, 1, n), '.'))")
    keyed = (urls.select("host", "path").distinct()
             .withColumn("labels", F.reverse(F.split("host", r"\.")))
             .select("host", "path", F.explode(levels).alias("domain"))
             .join(known.select("domain").distinct(), "domain"))
    slots = keyed.groupBy("domain").agg(F.ceil(F.count(F.lit(1)) / SLOT_URLS).cast("int").alias("slots"))
    end = F.unhex(F.lit("FF"))  # no UTF-8 text holds this byte: after all that begins with the path
    around = _with_parents(known).join(slots, "domain").withColumn("slot", F.explode(F.expr("sequence(0, slots - 1)")))
    place, none = F.col("path").cast("binary"), F.lit(None)
    edges = [around.select("domain", "slot", at.alias("at"), F.lit(0).alias("turn"),
                           F.struct(rule.alias("rule")).alias("active"), none.cast("string").alias("host"),
                           none.cast("string").alias("path"))
             for at, rule in ((place, F.col("rule")), (F.concat(place, end), F.col("around")))]
    stops = (keyed.join(slots, "domain")
             .select("domain", F.pmod(F.xxhash64("host", "path"), "slots").cast("int").alias("slot"), place.alias("at"),
                     F.lit(1).alias("turn"), none.cast(edges[0].schema["active"].dataType).alias("active"), "host", "path"))
    sweep = Window.partitionBy("domain", "slot").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    met = (edges[0].unionAll(edges[1]).unionAll(stops)
           .withColumn("active", F.last("active", ignorenulls=True).over(sweep))
           .where("turn = 1 and active.rule is not null"))
    length = F.char_length("active.rule.host") + F.char_length("active.rule.path")
    return met.groupBy("host", "path").agg(
        F.max_by("active.rule", F.struct(length, F.char_length("active.rule.host"))).alias("rule"))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Every row of ``pages`` (page_id, url) with its host, path, rule and verdict."""
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    return (parts.join(match_rules(parts, rules), ["host", "path"], "left")
            .select("page_id", "host", "path", F.concat("rule.host", "rule.path").alias("rule"),
                    F.coalesce("rule.verdict", F.lit(default)).alias("verdict")))


def filter_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), rule_table(spark))
