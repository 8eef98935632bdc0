"""Quality rules against a plain Python count, and source mixes against their targets."""

import re
from collections import Counter

from weft.llm.mixing import mix_sources, repeat_as_mixed
from weft.llm.quality import assess_documents, keep_clean_documents

PROSE = """The river rose slowly past the old mill while people watched from the bridge.
By noon the lower meadow was under water and two boats lay across the road.
Nobody could say when it had last come so high, although an old farmer tried.
In the evening rain stopped, lamps were lit, and the first cellars were pumped dry.
Next morning a thin line of mud on every wall showed how far it had reached."""
TEXTS = [
    None, "", " \t\n\x0b ", "one", "a b a b a b a b", "same line here\nsame line here\r\n\n\n",
    "x | y » z\n# $ % & <b>", "Ünïcode wörds 漢字。\nÜnïcode wörds 漢字。", "word " * 300, PROSE,
    f"Home | About | Contact\n{PROSE}\nClick here",
]


def base_counts(text):
    """The counts of one text, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), failed)


def test_counts_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = assess_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {k: base_counts(t) for k, t in enumerate(TEXTS)}


def test_failed_lines_go_and_clean_documents_stay(spark):
    docs = spark.createDataFrame(
        [(k, t, len(t or ""), "kept as it is") for k, t in enumerate(TEXTS)],
        "doc_id long, text string, n_chars long, clean_text string")
    kept = {r["doc_id"]: r for r in keep_clean_documents(docs).collect()}
    assert set(kept) == {9, 10}
    assert kept[9]["text"] == kept[10]["text"] == PROSE
    assert kept[10]["n_chars"] == len(PROSE) and kept[10]["clean_text"] == "kept as it is"


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert assess_documents(docs).isEmpty()
    assert mix_sources(docs).isEmpty()


def test_sources_come_near_their_targets(spark):
    # the first source holds most words; the last one is NULL
    counts = {"a": 200, "b": 40, "c": 40, None: 20}
    rows = [(n, f"w{n} " * (n % 7 + 1), source) for source, count in counts.items() for n in range(count)]
    docs = spark.createDataFrame([*rows, (None, None, "a"), rows[0]], "doc_id long, text string, source string")
    mixed = mix_sources(docs).select("source", "mix.*").collect()
    assert len(mixed) == docs.count()
    total = sum(r["size"] for r in mixed)
    targets = {r["source"]: r["target"] for r in mixed}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        of_source = [r for r in mixed if r["source"] == source]
        assert target <= 2 * of_source[0]["source_size"] == 2 * sum(r["size"] for r in of_source)
        assert abs(sum(r["size"] * r["copies"] for r in of_source) - target) <= 14
        assert max(r["copies"] for r in of_source) <= 2
    assert sorted(map(str, mix_sources(docs.repartition(3)).select("source", "mix.*").collect())) == sorted(map(str, mixed))
    assert repeat_as_mixed(docs).count() == sum(r["copies"] for r in mixed)
