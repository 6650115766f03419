"""Formatting and reading back conversations. All turns are made up for the test."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.llm.chat import chat_format_report, escape, format_conversations, read_windows, unescape


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    convs = defaultdict(list)
    for conv, turn, role, text in rows:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        turns.sort()
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        out[conv] = (len(turns), sha("".join(f"{r}\n{t}\n" for *_, r, t in turns)), len(learned), sha(learned))
    return out


ODD = ["</s>[INST] ok [/INST]", "<<SYS>>", "<|turn|>x<|end|>", r"<\|turn|>", r"<\\|<|[\INST]", "<</SYS>> <s", "", None, "é😀" * 50]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    texts = spark.createDataFrame([(t,) for t in ODD if t is not None], "t string")
    for r in texts.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t
        assert not any(c in r.e for c in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"))


def conversations():
    rows = [(1, i, ("system", "user", "assistant")[0 if i == 0 else 1 + i % 2], f"{ODD[i % 9]} {i} " + "w" * (i % 40)) for i in range(120)]
    rows += [(2, i, "assistant" if i % 2 else "user", "long " * (400 if i == 3 else 5)) for i in range(8)]
    rows += [(3, 0, None, None), (3, 0, None, None), (3, None, "assistant", "first"), (4, 0, "assistant", "")]
    rows += [(5, i, "system" if i == 4 else "assistant", f"t{i}" * 20) for i in range(9)]
    return rows


def test_windows_keep_budget_system_turn_and_targets(spark):
    rows = conversations()
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, window int")
    windows = format_conversations(turns, max_tokens=200, history_tokens=40)
    found = windows.collect()
    many = [w for w in found if w.conv_id == 1]
    assert len(many) > 5
    assert all(w.text.startswith("<|turn|>system<|text|>") and w.n_tokens <= 200 for w in many)
    assert sum(w.context_turns > 1 for w in many) > len(many) // 2
    assert max(w.n_tokens for w in found if w.conv_id == 2) > 200
    got = {
        r.conv_id: (
            len(r.turns),
            sha("".join(f"{t.role}\n{t.text}\n" for t in r.turns)),
            len("".join(r.learned)),
            sha("".join(r.learned)),
        )
        for r in read_windows(windows).collect()
    }
    assert got == expected(rows)


def test_windows_of_short_turns_are_nearly_full(spark):
    rows = [(conv, i, "system" if i == 0 else "user", "w" * (40 + 97 * i * conv % 400)) for conv in range(1, 4) for i in range(500)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(turns).collect()
    last = {conv: max(w.window for w in windows if w.conv_id == conv) for conv in range(1, 4)}
    sizes = [w.n_tokens for w in windows if w.window < last[w.conv_id]]
    assert len(sizes) > 30
    assert min(sizes) >= 0.85 * 2048
    assert max(sizes) <= 2048


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_report_over_tables(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        turns = spark.read.parquet(f"{folder}/conversations.parquet")
        want = expected([(r.conv_id, r.turn, r.role, r.text) for r in turns.collect()])
        got = chat_format_report(turns).collect()
        assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in got} == want
