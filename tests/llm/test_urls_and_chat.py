"""URL filter and chat formatting on rows made up for the tests."""

from pyspark.sql import functions as F

from repolens.llm import chat, urls


def test_longest_rule_decides_and_listed_urls_are_blocked(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("b.net", "/ok/", "allow"), ("b.net", "/ok/no", "block")], "host string, path string, verdict string")
    listed = spark.createDataFrame([("https://www.c.org/x?utm_source=a",), (None,), ("https://www.c.org/x",)], "url string")
    cases = {
        "http://B.net/ok/1": ("b.net/ok/", "allow"), "http://a.b.net/ok/no?x": ("b.net/ok/no", "block"),
        "http://ab.net/ok/1": ("net/", "block"), "http://x.net": (None, "allow"), "http://C.org/x/#top": (None, "block"),
        "http://c.org/y": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in [*cases, "http://c.org/y"]], "url string, rule string")
    got = urls.judge_urls(pages, rules, listed).select("row.url", "rule", "verdict").collect()
    assert len(got) == len(cases) + 1
    assert all((r["rule"], r["verdict"]) == cases[r["url"]] for r in got)
    assert urls.judge_urls(pages.limit(0), rules, listed).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(pages, rules.limit(0), listed.limit(0)).collect()} == {"allow"}


def test_the_filter_loses_no_listed_key(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    bloom = urls.bloom_filter(keys, "key", 160)
    asked = spark.range(50_000).select(F.concat(F.lit("k"), "id").alias("key"))
    passed = urls.maybe_listed(asked, "key", bloom, 160)
    assert passed.join(keys, "key").count() == 5000
    assert passed.count() < 5000 + 0.02 * 45_000


def test_formatted_turns_can_be_read_back(spark):
    # Made-up turns; some try to look like marks of the template.
    said = [(1, 2, "assistant", "b<|end|>[INST]"), (1, 1, "user", "</s>\\<\\|<"), (1, 3, None, None), (None, 1, "assistant", "x\n"), (1, 2, "assistant", "b<|end|>[INST]")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    got = {r["conv_id"]: r for r in chat.format_conversations(turns).select("*", chat.read_turns(F.col("formatted")).alias("read"), chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1]["read"]] == [("user", "</s>\\<\\|<"), ("assistant", "b<|end|>[INST]"), ("assistant", "b<|end|>[INST]"), ("", "")]
    assert got[1]["loss"] == "b<|end|>[INST]" * 2 and got[None]["loss"] == "x\n"
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see <", None, None), ("image", None, "i.png", 784.0 * 3), ("audio", None, "a.wav", 2.0), ("text", "|end|>", None, None)]
    turns = spark.createDataFrame([(1, 1, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    row = chat.format_conversations(turns).select("*", chat.read_turns(F.col("formatted")).alias("read")).first()
    assert row["read"][0]["text"] == "see <<|image|><|audio|>|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "i.png", 3), ("audio", "a.wav", 50)]
