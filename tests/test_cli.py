"""The command line: the three modes on small made-up files, and rejected requests."""

import random

from textsift.__main__ import main
from textsift.sinks.tables import VersionedTable, read_rows


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_bad_mode_and_missing_arguments_exit_1(spark, tmp_path):
    assert main(["Run", "in", "1", "--model", "m", "--alerts", "a"]) == 1
    assert main(["run ", "in", "1", "--model", "m", "--alerts", "a"]) == 1
    assert main(["train", "in", "1"]) == 1
    assert main(["segment", "in", "1", "--lexicon", "l"]) == 1


def test_train_run_and_segment(spark, tmp_path):
    rng = random.Random(3)
    ok_words = [f"ok{i}" for i in range(20)]
    bad_words = [f"bad{i}" for i in range(20)]
    # made-up labelled training lines and log lines
    train = []
    for i in range(600):
        spam = i % 3 == 0
        words = rng.choices(bad_words if spam else ok_words, k=6)
        train.append(("spam" if spam else "ham") + "\t" + " ".join(words))
    train.append("broken line without a tab")
    logs = [" ".join(rng.choices(bad_words, k=6)) for _ in range(20)] + [
        " ".join(rng.choices(ok_words, k=6)) for _ in range(20)
    ]
    data = _write(tmp_path / "train.tsv", train)
    log_file = _write(tmp_path / "run.log", logs)
    model = str(tmp_path / "model")
    metrics = str(tmp_path / "metrics")
    assert main(["train", data, "7", "--model", model, "--metrics", metrics, "--quarantine", str(tmp_path / "q")]) == 0
    assert spark.read.parquet(metrics).first().model_id == 7
    assert spark.read.parquet(str(tmp_path / "q")).count() == 1
    alerts = str(tmp_path / "alerts")
    assert main(["run", log_file, "9", "--model", model, "--alerts", alerts]) == 0
    exported = ["--export", str(tmp_path / "exports"), "--registry", "versions:" + str(tmp_path / "registry")]
    assert main(["run", log_file, "9", "--model", model, "--alerts", "versions:" + alerts + "2", *exported]) == 0
    assert read_rows(spark, VersionedTable(alerts + "2")).count() == spark.read.parquet(alerts).count()
    path = read_rows(spark, VersionedTable(str(tmp_path / "registry"))).first().output_path
    assert spark.read.text(path).count() == spark.read.parquet(alerts).count()
    versions = tmp_path / "versions"
    assert main(["train", data, "7", "--versions", str(versions), "--half-width"]) == 0
    assert [p.name.split("_")[2] for p in versions.iterdir()] == ["7"]
    rows = spark.read.parquet(alerts).collect()
    assert {r.job_id for r in rows} == {9}
    assert len(rows) >= 15 and all(r.job_log_line.startswith("[bad") for r in rows)

    texts = _write(tmp_path / "cn.txt", ["数据库连接失败", "ＣＰＵ　９９％"])
    lex = _write(tmp_path / "lex.txt", ["数据库", "连接", "失败"])
    stops = _write(tmp_path / "stop.txt", ["%"])
    out = str(tmp_path / "seg")
    assert main(["segment", texts, "1", "--lexicon", lex, "--stop-words", stops, "--output", out]) == 0
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["CPU 99", "数据库 连接 失败"]
