"""URL verdicts, chat templates and the corpus pipeline."""

from __future__ import annotations

import random

import pytest

from textmill.llm.chat_template import CONTROLS, Constant, TemplateError, compile_template, conversation_digests, escape, format_conversations, parse, read_turns, unescape
from textmill.llm.url_filter import UrlRule, judge_urls


def test_urls(spark):
    names = {"casino": True, "slots": True, "pills": True, "library": False, "garden": False, "school": False}
    labelled = spark.createDataFrame([(f"https://{p}{n}.test/en/{i}", b) for i, p in enumerate(("", "www.", "m.")) for n, b in names.items()], "url string, blocked boolean")
    rules = [UrlRule("net", "/", "block"), UrlRule("good.net", "/en/", "allow")]
    urls = ["http://A.Good.NET/en/x?q#f", "http://good.net/de/", "https://new-casino.test/en/1", "https://old-library.test/en/1", None, "", "no url", "http://good.net?x", "http://notgood.net/en/"]
    pages = spark.createDataFrame([(i, x, "mine") for i, x in enumerate(urls)], "page_id bigint, url string, score string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in sorted(judge_urls(pages, labelled, rules).collect())]
    assert rows[:4] == [("a.good.net", "/en/x", "good.net/en/", "allow"), ("good.net", "/de/", "net/", "block"), ("new-casino.test", "/en/1", None, "block"), ("old-library.test", "/en/1", None, "allow")]
    assert [x[:3] for x in rows[4:8]] == [("", "", None)] * 3 + [("good.net", "", None)] and rows[8][2] == "net/"
    assert judge_urls(pages.limit(0), labelled.limit(0), []).count() == 0


def test_escape_round_trip():
    rng = random.Random(2)
    parts = ["<", "|", "turn", "|>", "text", "end", "\\", "s>", "/s>", "[", "INST]", "/INST]", "a", "\n", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        hidden = escape(text)
        assert unescape(hidden) == text and not any(c in hidden for c in CONTROLS)


def test_template_language():
    assert parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% endif %}")[0] == Constant("abc")
    render = compile_template("{% for x in xs %}{% if x.on and not x['off'] %}{{ x.n | upper }}{% elif x.n == 'b' %}-{% else %}?{% endif %}{% endfor %}")
    assert render({"xs": [{"on": 1, "off": 0, "n": "a"}, {"on": 0, "off": 0, "n": "b"}, {"on": 0, "off": 0, "n": "c"}]})[0] == "A-?"
    for wrong in ("{{ x.__class__() }}", "{{ open('x') }}", "{% import os %}", "{% if a %}", "{{ }}", "{{ a | nothing }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
    with pytest.raises(TemplateError):
        compile_template("{{ x.__class__ }}")({"x": "text"})


def test_conversations_can_be_read_back(spark):
    # Made-up chat turns, some of which hold control strings.
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "<|end|>"), (2, 0, "user", None), (2, 0, "user", None), (None, None, None, "x")]
    rows = spark.createDataFrame([(*x, "mine") for x in turns], "conv_id bigint, turn bigint, role string, text string, formatted string")
    made = {r.conv_id: r for r in format_conversations(rows).collect()}
    assert read_turns(made[1].formatted) == [("user", "<|end|>"), ("assistant", "</s>[INST] ok")]
    (span,) = made[1].generated
    assert unescape(made[1].formatted[span.start : span.end]) == "</s>[INST] ok"
    assert read_turns(made[2].formatted) == [("user", "")] * 2 and read_turns(made[None].formatted) == [("", "x")]
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(format_conversations(rows)).collect()}
    assert digests == {1: (2, 13), 2: (2, 0), None: (1, 0)}


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    data = f"{data_root}/odd"
    docs = spark.read.parquet(f"{data}/documents.parquet").selectExpr("*", "lang as quality", "lang as findings")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data)
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
    assert 500 < docs.count() < 1000 and docs.filter("quality is distinct from lang").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, data).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
