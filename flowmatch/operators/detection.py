"""Detection: literal hits expanded to rule content entries, header tests, regex confirmation.

Semantics of a rule match, per stream (sender, receiver, direction, normalized text):

- every occurrence of every content literal is a candidate, once per content entry that uses
  that literal; several contents in one rule act as OR, and a content written twice gives two
  identical alerts (never deduplicate);
- the sid's effective header (its last definition) must have proto ``tcp`` (any case), each
  port ``any`` (any case) or equal as text to the stream's port, and an arrow that fits:
  ``->`` needs ``a2b``, ``<-`` needs ``b2a``, ``<>`` takes both, anything else takes none;
  rule addresses are never tested and ``<>`` does not swap the port tests;
- every regex of the sid, over all its definitions, must match somewhere in the text;
- a rule without contents never fires.

Plan: the rule set is dimension data, bounded by the feeds and not by traffic. It is collected
once (behind a size check) into a :class:`RuleIndex`. Streams are scanned in place: one Arrow
pass per partition finds literal hits, and for each (stream, sid) that needs it, runs the sid's
regexes once. Expansion to content entries is a broadcast hash join on the literal, header tests
are column filters, and offsets are exploded last, after the text has been dropped.
"""

from __future__ import annotations

import functools
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmatch.functions import multimatch
from flowmatch.functions.pyregex import folded, required_text, search_all
from flowmatch.operators.flows import STREAM_KEY
from flowmatch.operators.matching import pattern_places
from flowmatch.operators.rules import effective_rules, rule_literals, rule_regexes
from flowmatch.workers import ship_package

MAX_RULE_ENTRIES = 5_000_000

ALERT_COLUMNS = STREAM_KEY + ["direction", "sid", "msg", "pattern", "start_pos", "end_pos"]
CANDIDATE_COLUMNS = STREAM_KEY + ["direction", "pattern", "start_pos", "end_pos", "sid",
                                  "rule_file", "rule_no", "content_index", "proto", "sport",
                                  "arrow", "dport"]

ENTRY_SCHEMA = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("sid", T.LongType()),
    T.StructField("rule_file", T.StringType()),
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("content_index", T.IntegerType()),
    T.StructField("nocase", T.BooleanType()),
    T.StructField("msg", T.StringType()),
    T.StructField("proto", T.StringType()),
    T.StructField("sport", T.StringType()),
    T.StructField("arrow", T.StringType()),
    T.StructField("dport", T.StringType()),
    T.StructField("has_regex", T.BooleanType()),
])


def _port_may_match(port: Column) -> Column:
    return (F.lower(port) == "any") | port.rlike("^(0|[1-9][0-9]{0,4})$")


def header_may_fire(entries: DataFrame) -> Column:
    """Header tests that do not depend on the stream: rules failing them can never fire."""
    return ((F.lower(F.col("proto")) == "tcp") & F.col("arrow").isin("->", "<-", "<>")
            & _port_may_match(F.col("sport")) & _port_may_match(F.col("dport")))


def header_fits() -> Column:
    """The header test for a (stream, rule) row."""
    sport_ok = (F.lower(F.col("sport")) == "any") | (F.col("sport") == F.col("src_port").cast("string"))
    dport_ok = (F.lower(F.col("dport")) == "any") | (F.col("dport") == F.col("dst_port").cast("string"))
    arrow_ok = (((F.col("arrow") == "->") & (F.col("direction") == "a2b"))
                | ((F.col("arrow") == "<-") & (F.col("direction") == "b2a"))
                | (F.col("arrow") == "<>"))
    return (F.lower(F.col("proto")) == "tcp") & sport_ok & dport_ok & arrow_ok


def content_entries(rules: DataFrame) -> DataFrame:
    """Every content entry of every definition, with its sid's effective header and message."""
    lits = rule_literals(rules)
    eff = effective_rules(rules).select("sid", "msg", "proto", "sport", "arrow", "dport")
    regex_sids = rule_regexes(rules).select("sid").distinct().withColumn("has_regex", F.lit(True))
    return (lits.join(eff, "sid")
                .join(regex_sids, "sid", "left")
                .select("pattern", "sid", "rule_file", "rule_no", "content_index", "nocase",
                        "msg", "proto", "sport", "arrow", "dport",
                        F.coalesce("has_regex", F.lit(False)).alias("has_regex")))


def gather_regexes(rules: DataFrame, max_entries: int = MAX_RULE_ENTRIES) -> list:
    """Every (sid, pattern, ignore_case) of the rule set in definition order, size-checked
    before anything reaches the driver."""
    rows = (rule_regexes(rules).orderBy("sid", "rule_file", "rule_no", "pcre_index")
            .select("sid", "pattern", "ignore_case").limit(max_entries + 1).collect())
    if len(rows) > max_entries:
        raise ValueError(f"rule set has more than {max_entries} regexes; "
                         "split the feeds and run detection per part")
    return rows


class RuleIndex:
    """The accepted rule set gathered for matching: content entries and regexes per sid."""

    def __init__(self, spark: SparkSession, entries: list, regexes: dict):
        self.spark = spark
        self.entries = entries
        self.regexes_by_sid = regexes
        self.key = uuid.uuid4().hex
        self._entries_df = None
        self._bc = None

    @classmethod
    def from_rules(cls, rules: DataFrame, max_entries: int = MAX_RULE_ENTRIES) -> "RuleIndex":
        spark = rules.sparkSession
        rules = rules.persist()  # parsed once, read for entries and for regexes
        try:
            entries = content_entries(rules).limit(max_entries + 1).collect()
            if len(entries) > max_entries:
                raise ValueError(f"rule set has more than {max_entries} content entries; "
                                 "split the feeds and run detection per part")
            regex_rows = gather_regexes(rules, max_entries)
        finally:
            rules.unpersist()
        regexes: dict = {}
        for r in regex_rows:
            regexes.setdefault(r["sid"], []).append((r["pattern"], bool(r["ignore_case"])))
        return cls(spark, entries, regexes)

    def entries_df(self) -> DataFrame:
        if self._entries_df is None:
            self._entries_df = self.spark.createDataFrame(
                [tuple(r[f.name] for f in ENTRY_SCHEMA.fields) for r in self.entries], ENTRY_SCHEMA)
        return self._entries_df

    def firing_entries(self) -> list:
        """Entries whose static header tests pass; only their literals need searching."""
        out = []
        for r in self.entries:
            if not r["pattern"]:
                continue
            proto, arrow = (r["proto"] or ""), r["arrow"]
            if proto.lower() != "tcp" or arrow not in ("->", "<-", "<>"):
                continue
            if not (_static_port_ok(r["sport"]) and _static_port_ok(r["dport"])):
                continue
            out.append(r)
        return out

    def broadcast_payload(self):
        """Patterns and regex map for the executor-side scan, broadcast once."""
        if self._bc is None:
            firing = self.firing_entries()
            patterns = sorted({r["pattern"] for r in firing})
            by_pattern: dict = {}
            for r in firing:
                if r["has_regex"]:
                    by_pattern.setdefault(r["pattern"], set()).add(r["sid"])
            by_pattern = {p: sorted(s) for p, s in by_pattern.items()}
            needed = {sid for s in by_pattern.values() for sid in s}
            regexes = {sid: self.regexes_by_sid[sid] for sid in needed}
            self._bc = self.spark.sparkContext.broadcast((patterns, by_pattern, regexes))
        return self._bc


def _static_port_ok(port) -> bool:
    if port is None:
        return False
    if port.lower() == "any":
        return True
    return port.isdigit() and port.isascii() and (port == "0" or not port.startswith("0")) and len(port) <= 5


def literal_hits(streams: DataFrame, index: RuleIndex, id_cols: list[str],
                 text_col: str = "text") -> DataFrame:
    """Per (stream, literal found): ``id_cols``, ``pattern``, ``starts`` and ``regex_ok``."""
    spark = streams.sparkSession
    ship_package(spark)
    bc = index.broadcast_payload()
    key = index.key
    id_fields = [streams.schema[c] for c in id_cols]
    schema = T.StructType(id_fields + [
        T.StructField("pattern", T.StringType()),
        T.StructField("starts", T.ArrayType(T.IntegerType())),
        T.StructField("regex_ok", T.ArrayType(T.LongType())),
    ])
    fn = functools.partial(multimatch.pattern_hit_batches, text_col="_text", id_cols=id_cols,
                           key=key, patterns_fn=lambda bc=bc: bc.value[0],
                           regex_fn=lambda bc=bc: (bc.value[1], bc.value[2]))
    return streams.select(*id_cols, F.col(text_col).alias("_text")).mapInArrow(fn, schema)


def detect_with_index(streams: DataFrame, index: RuleIndex, text_col: str = "text",
                      extra_cols: list[str] | None = None, keep_entry: bool = False) -> DataFrame:
    """Alerts for normalized streams against a gathered rule set.

    ``extra_cols`` are carried from the stream rows to its alerts; ``keep_entry`` also keeps the
    content entry (``rule_file, rule_no, content_index``) that produced each alert.
    """
    extra = list(extra_cols or [])
    id_cols = STREAM_KEY + ["direction"] + extra
    entries = F.broadcast(index.entries_df().filter(header_may_fire(index.entries_df())))
    entry = ["rule_file", "rule_no", "content_index"] if keep_entry else []
    hits = literal_hits(streams, index, id_cols, text_col)
    joined = hits.join(entries, "pattern")
    fired = joined.filter(header_fits() & (~F.col("has_regex")
                                           | F.array_contains(F.col("regex_ok"), F.col("sid"))))
    return fired.select(
        *STREAM_KEY, "direction", "sid", "msg", "pattern",
        F.explode("starts").alias("start_pos"), *extra, *entry,
    ).withColumn("end_pos", (F.col("start_pos") + F.length("pattern")).cast("int")
    ).select(*ALERT_COLUMNS, *extra, *entry)


def detect(streams: DataFrame, rules: DataFrame, text_col: str = "text",
           extra_cols: list[str] | None = None) -> DataFrame:
    """Alerts: every content occurrence in every normalized stream that passes header and
    regex tests. ``rules`` are accepted rule blocks (see ``ingest_rule_feeds``)."""
    return detect_with_index(streams, RuleIndex.from_rules(rules), text_col, extra_cols)


def rule_candidates(streams: DataFrame, rules: DataFrame, text_col: str = "text") -> DataFrame:
    """Literal occurrences expanded to every content entry using them, with the effective header;
    no header or regex test yet. A literal meets its entries once for each stream, before its places become rows."""
    entries = content_entries(rules)
    id_cols = STREAM_KEY + ["direction"]
    hits = pattern_places(streams, text_col, entries.select("pattern"), id_cols)
    candidates = hits.join(F.broadcast(entries), "pattern").withColumn("start_pos", F.explode("starts"))
    return candidates.withColumn("end_pos", F.col("start_pos") + F.length("pattern")).select(*CANDIDATE_COLUMNS)


def filter_headers(candidates: DataFrame) -> DataFrame:
    """Keep candidate rows whose rule header fits the stream's protocol, ports and direction."""
    return candidates.filter(header_fits())


def _confirm_batches(batches, *, text_col, id_cols, key, rules_fn):
    always, by_text, regexes = rules_fn()
    automaton = multimatch.automaton_for(key, lambda: by_text)
    for batch in batches:
        rows, sids = [], []
        for i, text in enumerate(batch.column(text_col).to_pylist()):
            if text is None:
                continue
            held = {found for _, (found, _) in automaton.iter(folded(text))} if automaton is not None else ()
            for sid in (*always, *(sid for found in held for sid in by_text[found])):
                if search_all(text, regexes[sid]):
                    rows.append(i)
                    sids.append(sid)
        take = pa.array(rows, pa.int32())
        cols = [batch.column(c).take(take) for c in id_cols] + [pa.array(sids, pa.int64())]
        yield pa.RecordBatch.from_arrays(cols, names=list(id_cols) + ["sid"])


def confirm_regex(streams: DataFrame, rules: DataFrame, text_col: str = "text",
                  id_cols: list[str] | None = None) -> DataFrame:
    """(stream, sid) pairs, over every sid with regexes, whose regexes all match the text.

    One dictionary pass finds the plain texts that the regexes cannot match without (``required_text``), and
    a sid's regexes run only where its longest one stands.
    """
    spark = streams.sparkSession
    ship_package(spark)
    id_cols = list(id_cols or STREAM_KEY)
    by_sid: dict = {}
    for r in gather_regexes(rules):
        by_sid.setdefault(r["sid"], []).append((r["pattern"], bool(r["ignore_case"])))
    by_text: dict = {}
    for sid, regexes in by_sid.items():
        by_text.setdefault(max((required_text(pattern) for pattern, _ in regexes), key=len), []).append(sid)
    bc = spark.sparkContext.broadcast((by_text.pop("", []), by_text, by_sid))
    schema = T.StructType([streams.schema[c] for c in id_cols] + [T.StructField("sid", T.LongType())])
    fn = functools.partial(_confirm_batches, text_col="_text", id_cols=id_cols, key=uuid.uuid4().hex,
                           rules_fn=lambda: bc.value)
    return streams.select(*id_cols, F.col(text_col).alias("_text")).mapInArrow(fn, schema)
