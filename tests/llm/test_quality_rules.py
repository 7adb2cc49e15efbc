import random
import re
from collections import Counter

from panelcast.llm import quality_rules


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_a_plain_reading(spark):
    """Made-up texts with repeated words and lines, symbols, odd white space and characters outside ASCII."""
    rng = random.Random(4)
    parts = ["a", "b", "c#", "é", "\U0001f600|", "word", "<i>", "\u00a0x"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\n\n", "\t", " \r\n", "\v"]) for _ in range(rng.randrange(150))) for _ in range(80)]
    rows = [*enumerate(texts), (3, texts[3]), (500, None), (501, ""), (502, " \n\t\n"), (None, "x " * 5000), (503, "a b c")]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in rows], "doc_id long, text string, source string, n_words int")
    got = quality_rules.judge_documents(docs).drop("host").collect()
    want = [(i, *(own := by_hand(t)), not own[-1]) for i, t in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_a_bad_host_takes_down_its_documents_and_a_small_one_does_not(spark):
    """Made-up hosts: most fail rarely, one fails nine times in ten, one has a single failure."""
    good, bad = " ".join(f"word{i}" for i in range(60)), "too short"
    rows = [(f"host{h}", bad if k == 0 else good) for h in range(30) for k in range(20)]
    rows += [("spam", good if k % 10 == 0 else bad) for k in range(200)] + [("tiny", bad), ("tiny", good)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {(r.host, r.base_failed): r.kept for r in quality_rules.judge_documents(docs).collect()}
    assert kept[("host3", False)] and kept[("tiny", False)]
    assert not kept[("spam", False)] and not kept[("host3", True)]


def test_one_bad_document_does_not_condemn_hosts_of_one_document(spark):
    """Made-up hosts with a single document each, of which one in twenty is full of symbols."""
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, good + " ####" * 20 if i % 20 == 0 else good, f"host{i}") for i in range(200)], "doc_id long, text string, source string")
    rules = {"many_symbols": "20 * n_symbols > word_chars"}
    assert quality_rules.judge_documents(docs, rules=rules).where("not base_failed and not kept").count() == 0
