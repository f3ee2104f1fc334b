"""Agreement of the two event sources, discovered rule tables and mis-encoded texts."""

from collections import Counter

from sessionlens.functions.encoding import readable
from sessionlens.operators.agreement import column_agreement
from sessionlens.plans import event_features, raw_ingest, source_checks
from sessionlens.sources.tables import EVENT_COLUMNS, read_rules


def _byte(char):
    return bytes([ord(char)]) if ord(char) < 256 else char.encode("cp1252")


def _readable(text):
    """The same rule character by character."""
    found = None
    while text and not text.isascii():
        try:
            text = found = b"".join(map(_byte, text)).decode("utf-8")
        except UnicodeError:
            break
    return found


def test_readable_form_of_misread_text(spark):
    # Made-up lines, each also misread once, twice and three times.
    plain = ["It’s", "café", "naïve – “yes”", "日本", "😀 ok", "ascii", "", "\x81 é", "Ã", "a\nb é"]
    lines = set(plain)
    for text in plain:
        for _ in range(3):
            text = "".join(chr(b) if b in (0x81, 0x8D, 0x8F, 0x90, 0x9D) else bytes([b]).decode("cp1252") for b in text.encode())
            lines.add(text)
        lines.add(plain[0].encode().decode("latin-1"))
    frame = spark.createDataFrame([(x,) for x in sorted(lines)] + [(None,)], "text string")
    got = {r.text: r.found for r in frame.select("text", readable(frame.text).alias("found")).collect()}
    assert got == {x: _readable(x) for x in lines} | {None: None}
    assert got["Itâ€™s"] == "It’s" and got["café"] is None


def test_repair_candidates_cover_both_logs(spark, sf001):
    got = source_checks.text_repair_candidates(spark, sf001).toPandas()
    in_events = Counter(r.text for r in spark.read.parquet(f"{sf001}/game_events.parquet").select("text").collect() if _readable(r.text))
    in_raw = Counter(r.text for r in raw_ingest.decode_raw_payloads(spark, sf001).select("text").collect() if _readable(r.text))
    assert len(got) == got.old_value.nunique() > 0
    assert {r.old_value: (r.new_value, r.n_events, r.n_raw) for r in got.itertuples()} == {
        x: (_readable(x), in_events[x], in_raw[x]) for x in in_events | in_raw}


def test_agreement_counts_pairs_and_lone_rows(spark):
    schema = "k int, a string, b double"
    official = spark.createDataFrame([(1, "x", 1.0), (1, "y", 1.0), (2, None, 2.0), (3, "z", None)], schema)
    converted = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (4, "w", 0.0), (None, "v", 0.0)], schema)
    rows = {r.column_name: tuple(r)[1:] for r in column_agreement(official, converted, ["k"], ["a", "b"]).collect()}
    assert rows == {"a": (3, 2, 1, 2), "b": (3, 2, 1, 2)}
    empty = column_agreement(official.limit(0), converted.limit(0), ["k"], ["a", "b"]).collect()
    assert [tuple(r)[1:] for r in empty] == [(0, 0, 0, 0)] * 2


def test_conversion_agreement_equals_a_plain_comparison(spark, sf001):
    got = {r.column_name: r for r in source_checks.conversion_agreement(spark, sf001).collect()}
    assert len(got) == 19 and "correct" in got
    official = spark.read.parquet(f"{sf001}/game_events.parquet").distinct().toPandas()
    clean = raw_ingest.raw_log_conversion(spark, sf001).toPandas()
    sessions = {r.session_id for r in raw_ingest.derive_outcome_labels(spark, sf001).select("session_id").distinct().collect()}
    sessions &= set(official.session_id)
    official, clean = (x[x.session_id.isin(sessions)] for x in (official, clean))
    keys = ["session_id", "index"]
    pairs = official.merge(clean, on=keys, suffixes=("_o", "_c"))
    lone = len(official) - len(pairs[keys].merge(official[keys]).drop_duplicates().merge(official[keys]))
    for name in set(EVENT_COLUMNS) - set(keys):
        a, b = pairs[f"{name}_o"], pairs[f"{name}_c"]
        assert got[name].n_pairs == len(pairs) and got[name].n_official_only == lone
        assert got[name].n_equal == ((a == b) | (a.isna() & b.isna())).sum()


def test_discovered_tables_serve_the_feature_jobs(spark, sf001, tmp_path):
    source_checks.rule_table_discovery(spark, sf001, out_dir=str(tmp_path / "rules"))
    pairs, words = (read_rules(spark, str(tmp_path / "rules"), name).toPandas() for name in ("milestone_pairs", "stage_vocab"))
    assert len(pairs) and not words.duplicated(["stage", "column_name", "value"]).any()
    for _, group in words.groupby(["stage", "column_name"]):
        assert sorted(group.position) == list(range(len(group)))
    assert event_features.fe.milestone_gaps(
        event_features.prepare_events(spark, sf001), read_rules(spark, str(tmp_path / "rules"), "milestone_pairs")).count() > 0
