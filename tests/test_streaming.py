import os
import tempfile

from sparsereduce.sources.libsvm import parse_lines
from sparsereduce.streaming.jobs import ingest_stream, read_ingested

# made-up LibSVM lines arriving as files of a landing folder
FILES = {
    "a": ["1 1:1 3:2", "# header", "0 2:5", "bad line"],
    "b": ["", "1 4:1", "0 5:1 4:1"],
    "c": ["1 2:NaN 6:0"],
}


def write_file(spark, folder, name, lines, start):
    rows = [(start + i, name, "train", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file_name string, split string, line_no long, line string")
    tmp = os.path.join(folder + "-tmp", name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    return df


def test_ingest_survives_a_restart_and_reads_each_file_once(spark):
    work = tempfile.mkdtemp()
    landing, out, ck = f"{work}/landing", f"{work}/out", f"{work}/ck"
    frames = [write_file(spark, landing, "a", FILES["a"], 0)]
    schema = frames[0].schema
    ingest_stream(spark, landing, out, ck, schema, num_features=6)
    frames.append(write_file(spark, landing, "b", FILES["b"], 100))
    frames.append(write_file(spark, landing, "c", FILES["c"], 200))
    ingest_stream(spark, landing, out, ck, schema, num_features=6)
    ingest_stream(spark, landing, out, ck, schema, num_features=6)  # nothing new
    valid, bad = read_ingested(spark, out)
    got = sorted(r.line_id for r in valid.collect())
    all_lines = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expect = sorted(r.line_id for r in parse_lines(all_lines, 6, keep=["line_id"]).collect())
    assert got == expect
    assert sorted((r.line_id, r.reason) for r in bad.collect()) == [(3, "label"), (102, "order")]


def test_daily_counts_are_kept_current(spark):
    """Copies and late rows across batches and restarts; a batch writes only the days it has changed."""
    from sparsereduce.streaming.jobs import daily_ctr_stream, read_daily_ctr

    work = tempfile.mkdtemp()
    schema = "sample_id long, split string, label double, logged_at timestamp"
    day = lambda d, h=1: f"2026-03-{d:02d} {h:02d}:00:00"
    batches = [
        [(1, "train", 1.0, day(2)), (2, "train", 0.0, day(2)), (3, "valid", None, day(2))],
        [(2, "train", 0.0, day(2)), (4, "train", 3.0, day(3)), (4, "train", 3.0, day(3))],
        [(5, "train", 1.0, day(2, 9)), (1, "train", 1.0, day(2))],
    ]
    expected = [{(2, 2, 1)}, {(2, 2, 1), (3, 1, 0)}, {(2, 3, 2), (3, 1, 0)}]
    for i, rows in enumerate(batches):
        made = spark.createDataFrame(rows, schema.replace("timestamp", "string")).selectExpr("* except (logged_at)", "cast(logged_at as timestamp)")
        made.coalesce(1).write.mode("append").parquet(f"{work}/in")
        for _ in range(2):  # the second start finds nothing new
            daily_ctr_stream(spark, f"{work}/in", f"{work}/out", f"{work}/checkpoint", made.schema)
        found = read_daily_ctr(spark, f"{work}/out").collect()
        assert {(r.day.day, r.n_impressions, r.n_clicks) for r in found} == expected[i]
        assert all(r.ctr == r.n_clicks / r.n_impressions for r in found)
    changed = spark.read.parquet(f"{work}/out").groupBy("batch").count().collect()
    assert sum(r["count"] for r in changed) == 3
