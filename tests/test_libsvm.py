import bz2
import os
import tempfile

from sparsereduce.sources.libsvm import annotate, parse_lines, read_libsvm, write_libsvm

INF = float("inf")

# made-up LibSVM lines, one per rule of the parser
CASES = [
    ("1 1:1 3:2", "valid", None),
    ("  -1 2:0.5 4:1e3\r", "valid", None),
    ("+1 1:0 2:NaN", "valid", None),
    ("0", "valid", None),
    ("", "blank", None),
    (" \t ", "blank", None),
    ("# a comment", "comment", None),
    ("1\t2:1", "invalid", "tab"),
    ("abc 1:1", "invalid", "label"),
    ("1 qid:3 2:1", "invalid", "token"),
    ("1 17:", "invalid", "token"),
    ("1 :1", "invalid", "token"),
    ("1 4:x", "invalid", "token"),
    ("1 2:1 # trailing", "invalid", "token"),
    ("1 0:1", "invalid", "index_range"),
    ("1 7:1", "invalid", "index_range"),
    ("1 99999999999999999999:1", "invalid", "index_range"),
    ("1 3:1 2:1", "invalid", "order"),
    ("1 2:1 2:1", "invalid", "order"),
    ("1  2:1   3:4 ", "valid", None),
    ("1 2:3\u0085", "invalid", "token"),
    ("1 2:3\u2028", "invalid", "token"),
    ("1 2:3\r 4:5", "invalid", "token"),
    ("1\u2029 2:3", "invalid", "label"),
    ("1 2:3 \u0085", "invalid", "token"),
]


def test_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "line_id long, line string")
    got = {r["line_id"]: (r["kind"], r["reason"]) for r in annotate(df, 6).collect()}
    for i, (_, kind, reason) in enumerate(CASES):
        assert got[i] == (kind, reason), CASES[i]


def test_values(spark):
    df = spark.createDataFrame([(0, "+1 1:0 2:NaN 3:2.5"), (1, "0"), (2, "-1 6:-3")], "line_id long, line string")
    rows = {r["line_id"]: r for r in parse_lines(df, 6, keep=["line_id"]).collect()}
    assert rows[0]["label"] == 1.0
    assert rows[0]["features"]["indices"] == [1, 2]
    v = rows[0]["features"]["values"]
    assert v[0] != v[0] and v[1] == 2.5
    assert rows[1]["features"]["indices"] == [] and rows[1]["features"]["size"] == 6
    assert rows[2]["label"] == -1.0 and rows[2]["features"]["indices"] == [5]


def test_write_read_round_trip(spark):
    rows = spark.createDataFrame(
        [(1.0, (0, 8, [0, 3], [1.5, -2.0])), (0.0, (0, 8, [], [])), (1.0, (0, 8, [7], [0.1])), (0.0, (0, 8, [1, 2], [-INF, INF]))],
        "label double, features struct<type:tinyint,size:int,indices:array<int>,values:array<double>>",
    )
    folder = os.path.join(tempfile.mkdtemp(), "svm")
    write_libsvm(rows, folder)
    back = read_libsvm(spark, folder, 8).select("label", "features.indices", "features.values")
    got = sorted((r[0], tuple(r[1]), tuple(r[2])) for r in back.collect())
    assert got == sorted([(1.0, (0, 3), (1.5, -2.0)), (0.0, (), ()), (1.0, (7,), (0.1,)), (0.0, (1, 2), (-INF, INF))])


def test_bz2_files_read_in_parallel(spark):
    folder = tempfile.mkdtemp()
    for k in range(3):
        with bz2.open(os.path.join(folder, f"part-{k}.svm.bz2"), "wt") as fh:
            for i in range(200):
                fh.write(f"{i % 2} {k + 1}:{i}\n")
    rows = read_libsvm(spark, folder, 10)
    assert rows.count() == 600
    names = {r["file_name"] for r in rows.select("file_name").distinct().collect()}
    assert names == {f"part-{k}.svm" for k in range(3)}


def test_scan_partitions_the_table(spark, sf001):
    from sparsereduce.plans.scans import libsvm_quarantine, libsvm_scan
    from sparsereduce.sources.libsvm import classify_lines
    from sparsereduce.session import table

    lines = table(spark, sf001, "svm_lines")
    kinds = classify_lines(lines, 2_097_152).groupBy("kind").count().collect()
    by = {r["kind"]: r["count"] for r in kinds}
    assert libsvm_scan(spark, sf001).count() == by["valid"]
    assert libsvm_quarantine(spark, sf001).count() == by["invalid"]
    assert sum(by.values()) == lines.count()
