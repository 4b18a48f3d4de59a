"""Streaming jobs over a folder of invented dropped files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.plans import streams
from tessera.streaming import feed, rate

# Invented sales files.  a.csv has no header, so its first data line is
# taken as the header; c.csv holds only a header; g.csv starts with an empty line.
FILES = {
    "a.csv": ["10,x,10,2,2024-05-03", "11,y,5,1,2024-05-02", "12,z,1,1,2024-05-01"],
    "b.csv": ["Item_Id,Item_name,Item_price,Item_qty,date", '13,"w, v",3,3,2024-06-02', "14,u,bad,3,2024-06-01", ""],
    "c.csv": ["Item_Id,Item_name,Item_price,Item_qty,date"],
    "e f+g.csv": ["Item_Id,Item_name,Item_price,Item_qty,date", "15,t,1.5,,2024-01-09", "16,s,2,2,"],
    "g.csv": ["", "18,q,2,1,2024-08-01", "  ", "19,p,3,1,2024-07-31"],
}
LATE = {"d.csv": ["Item_Id,Item_name,Item_price,Item_qty,date", "17,r,2,2,2024-07-01"]}

EXPECTED = {
    "a.csv": (dt.date(2024, 5, 2), 6.0),
    "b.csv": (dt.date(2024, 6, 2), 9.0),
    "e f+g.csv": (dt.date(2024, 1, 9), 4.0),
    "g.csv": (dt.date(2024, 8, 1), 5.0),
}


def drop(folder, files, mtime):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        path = os.path.join(folder, name)
        with open(path, "w") as handle:
            handle.write("".join(line + "\n" for line in lines))
        os.utime(path, (mtime, mtime))


def totals(df):
    return {r["FName"]: (r["sDate"], r["Total_Cost"]) for r in df.collect()}


def test_complete_mode_totals_survive_restart(spark, scratch):
    folder, checkpoint, output = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out"
    drop(folder, FILES, 1_700_000_000)
    query = feed.start_file_totals(feed.read_whole_files(spark, folder, 2), checkpoint, output, available_now=True)
    query.awaitTermination()
    first = feed.current_table(spark, output)
    assert totals(first) == EXPECTED
    assert first.where(F.col("timestamp").isNull()).count() == 0

    drop(folder, LATE, 1_700_000_100)
    query = feed.start_file_totals(feed.read_whole_files(spark, folder, 2), checkpoint, output, available_now=True)
    query.awaitTermination()
    assert totals(feed.current_table(spark, output)) == {**EXPECTED, "d.csv": (dt.date(2024, 7, 1), 4.0)}


def test_upsert_totals_survive_restart_and_replay(spark, scratch):
    folder, checkpoint, table = f"{scratch}/in", f"{scratch}/ck", f"{scratch}/table"
    drop(folder, FILES, 1_700_000_000)
    query = feed.start_file_totals_upsert(feed.read_feed_stream(spark, folder, 1), checkpoint, table, available_now=True)
    query.awaitTermination()
    assert totals(feed.current_table(spark, table)) == EXPECTED

    drop(folder, LATE, 1_700_000_100)
    query = feed.start_file_totals_upsert(feed.read_feed_stream(spark, folder, 1), checkpoint, table, available_now=True)
    query.awaitTermination()
    final = {**EXPECTED, "d.csv": (dt.date(2024, 7, 1), 4.0)}
    assert totals(feed.current_table(spark, table)) == final

    # Replaying the last batch appends the same rows again.
    last = spark.read.parquet(table).select(F.max("batch")).first()[0]
    replay = spark.read.text(f"{folder}/d.csv").select(
        F.lit("d.csv").alias("FName"), F.lit(0).cast("long").alias("_block"), F.col("value").alias("line")
    )
    feed.upsert_file_totals(replay, last, table)
    assert totals(feed.current_table(spark, table)) == final


def test_upsert_keeps_latest_values(spark, scratch):
    table = f"{scratch}/table"
    day = dt.date(2024, 1, 1)
    for epoch, (name, price) in enumerate([("a", 2.0), ("b", 3.0), ("a", 5.0), ("c", 7.0)]):  # file a is dropped twice
        batch = spark.createDataFrame([(name, 0, f"1,x,{price},1,2024-01-01")], "FName string, _block long, line string")
        feed.upsert_file_totals(batch, epoch, table, header=False)
    assert totals(feed.current_table(spark, table)) == {"a": (day, 5.0), "b": (day, 3.0), "c": (day, 7.0)}


def item_sales(files):
    """Totals by hand, with the fields of the invented files split at commas outside quotes."""
    found = {}
    for line in (line for lines in files.values() for line in lines):
        parts = line.replace('"w, v"', "w v").split(",")
        if parts[0].isdigit():
            n, units, revenue = found.get(int(parts[0]), (0, None, None))
            units = units if parts[3] == "" else (units or 0) + int(parts[3])
            if parts[2] != "bad" and parts[3]:
                revenue = (revenue or 0) + float(parts[2]) * int(parts[3])
            found[int(parts[0])] = (n + 1, units, revenue)
    return found


def test_item_sales_survive_restart_in_any_order(spark, scratch):
    more = {"h.csv": ["10,x,1,1,2024-01-01", "15,t,2,3,bad", "Item_Id,Item_name,Item_price,Item_qty,date"], **LATE}
    for name, waves in (("a", (FILES, more)), ("b", (more, FILES))):
        out = f"{scratch}/{name}"
        for time, wave in enumerate(waves):
            drop(f"{out}/in", wave, 1_700_000_000 + time)
            stream = feed.read_feed_stream(spark, f"{out}/in", 2)
            feed.start_item_sales(stream, f"{out}/ck", f"{out}/sales", available_now=True).awaitTermination()
            feed.start_set_aside(stream, f"{out}/ck2", f"{out}/aside", available_now=True).awaitTermination()
        rows = feed.current_table(spark, f"{out}/sales", feed.SALES_SCHEMA, "Item_Id").collect()
        assert {r.Item_Id: (r.n_lines, r.units, r.revenue) for r in rows} == item_sales({**FILES, **more})
        headers = sum(line.startswith("Item_Id") for lines in {**FILES, **more}.values() for line in lines)
        assert spark.read.parquet(f"{out}/aside").count() == headers


def test_stream_equals_batch_parse(spark, scratch):
    from tessera.operators.sales import file_totals
    from tessera.sources.feed import parse_feed_lines

    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    batch = {r["FName"]: (r["sDate"], r["Total_Cost"]) for r in file_totals(parse_feed_lines(table)).collect()}
    assert batch == EXPECTED


def test_increment_over_replayed_table(spark, scratch):
    folder = f"{scratch}/table"
    spark.createDataFrame([(i, 1_600_000_000 + i) for i in range(25)], "line_no long, ts long").write.parquet(
        f"{folder}/events.parquet"
    )
    schema = "line_no long, ts long"
    stream = rate.table_as_rate(spark, f"{folder}/events.parquet", "*.parquet", schema, "ts", "line_no")
    query = rate.start_append(rate.increment(stream), f"{scratch}/ck", f"{scratch}/out", available_now=True)
    query.awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert sorted((r["value"], r["result"]) for r in out.collect()) == [(i, i + 1) for i in range(25)]


def test_builtin_rate_source_and_memory_sink(spark):
    from tessera.streaming.sinks import start_stream

    stream = rate.increment(rate.rate_stream(spark, rows_per_batch=7))
    query = start_stream(stream, "append", "memory", query_name="rate_plus_one", available_now=True)
    query.awaitTermination()
    rows = spark.sql("SELECT value, result FROM rate_plus_one").collect()
    assert rows and all(r["result"] == r["value"] + 1 for r in rows)
    assert stream.isStreaming and stream.columns == ["timestamp", "value", "result"]


def test_complete_mode_on_memory_sink(spark, scratch):
    from tessera.streaming.sinks import start_stream

    folder = f"{scratch}/in"
    drop(folder, FILES, 1_700_000_000)
    lines = feed.read_feed_stream(spark, folder).groupBy("FName").count()
    query = start_stream(lines, "complete", "memory", checkpoint=f"{scratch}/ck", query_name="file_lines",
                         available_now=True)
    query.awaitTermination()
    assert {r["FName"]: r["count"] for r in spark.table("file_lines").collect()} == {n: len(f) for n, f in FILES.items()}


def test_first_row_of_files_split_in_many_blocks(spark, scratch):
    folder = f"{scratch}/in"
    body = [f"{i},n{i},1.0,1,2021-01-{(i % 28) + 1:02d}" for i in range(2, 600)]
    drop(folder, {"big.csv": ["Item_Id,Item_name,Item_price,Item_qty,date", "1,first,2.0,1,2020-01-01", *body]}, 1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        for header, first, start in (
            (True, (dt.date(2020, 1, 1), 600.0), feed.start_file_totals),
            (True, (dt.date(2020, 1, 1), 600.0), feed.start_file_totals_upsert),
            (False, (None, 600.0), feed.start_file_totals),
        ):
            out = f"{scratch}/{start.__name__}-{header}"
            read = feed.read_whole_files if start is feed.start_file_totals else feed.read_feed_stream
            start(read(spark, folder), f"{out}/ck", f"{out}/table", available_now=True, header=header).awaitTermination()
            assert totals(feed.current_table(spark, f"{out}/table")) == {"big.csv": first}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_ratings_replay_reads_one_file_and_folders_alike(spark, scratch):
    rows = spark.range(100).selectExpr("id AS line_no", "id AS user_id", "id AS movie_id", "3 AS rating", "id AS ts")
    rows.repartition(3).write.parquet(f"{scratch}/many/ratings.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/part")
    os.makedirs(f"{scratch}/one")
    part = next(name for name in os.listdir(f"{scratch}/part") if name.endswith(".parquet"))
    os.link(f"{scratch}/part/{part}", f"{scratch}/one/ratings.parquet")
    for folder in ("many", "one"):
        got = streams.stream_rate_increment(spark, f"{scratch}/{folder}")
        assert sorted(r.result for r in got.collect()) == list(range(1, 101))


def test_sessions_take_late_ratings_in_any_order(spark, scratch):
    """Invented ratings that arrive in random order, over batches, a restart and a replay."""
    import random

    from tessera.streaming import sessions

    rows = [(user, ts) for user in (1, 2) for ts in (0, 100, 100, 200, 301, 402, 5_000_000, 5_000_050, sessions.BLOCK - 10, sessions.BLOCK + 20)]
    expected = {(u, a, b, n) for u in (1, 2) for a, b, n in (
        (0, 200, 4), (301, 301, 1), (402, 402, 1), (sessions.BLOCK - 10, sessions.BLOCK + 20, 2), (5_000_000, 5_000_050, 2))}
    random.Random(4).shuffle(rows)
    table = f"{scratch}/parts"
    for wave in range(3):
        part = spark.createDataFrame(rows[wave::3], "user_id long, ts long")
        part.write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema("user_id long, ts long").option("maxFilesPerTrigger", 2).parquet(f"{scratch}/in")
        sessions.start_sessions(stream, f"{scratch}/ck", table, available_now=True, gap=100).awaitTermination()
    again = spark.read.parquet(table).where("batch = 1")
    again.write.mode("append").parquet(table)  # as a replayed batch would
    assert {tuple(r) for r in sessions.current_sessions(spark, table, gap=100).collect()} == expected


def test_small_files_share_a_batch_limited_by_size(spark, scratch):
    drop(f"{scratch}/in", FILES, 1_700_000_000)
    for limit, batches in ((1 << 20, 1), (1, len(FILES))):
        lines = feed.read_whole_files(spark, f"{scratch}/in", max_bytes_per_trigger=limit)
        query = feed.start_file_totals(lines, f"{scratch}/ck{limit}", f"{scratch}/out{limit}", available_now=True)
        query.awaitTermination()
        assert len([p for p in query.recentProgress if p["numInputRows"]]) == batches
        assert totals(feed.current_table(spark, f"{scratch}/out{limit}")) == EXPECTED


def test_upserts_of_small_files_share_a_batch_limited_by_size(spark, scratch):
    drop(f"{scratch}/in", FILES, 1_700_000_000)
    stream = feed.read_feed_stream(spark, f"{scratch}/in", max_bytes_per_trigger=1 << 20)
    feed.start_file_totals_upsert(stream, f"{scratch}/ck", f"{scratch}/out", available_now=True).awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").select("batch").distinct().count() == 1
    assert totals(feed.current_table(spark, f"{scratch}/out")) == EXPECTED


def test_packed_files_give_the_same_totals_from_few_files(spark, scratch):
    """The invented files and 300 more share four packs; a second wave comes after a restart."""
    more = {f"s{n}.csv": ["Item_Id", f"{20 + n % 3},x,{n},1,2024-01-01"] for n in range(300)}
    expected = {**EXPECTED, "d.csv": (dt.date(2024, 7, 1), 4.0), **{f"s{n}.csv": (dt.date(2024, 1, 1), float(n)) for n in range(300)}}
    for wave in ({**FILES, **more}, LATE):
        rows = [(name, at, line) for name, lines in wave.items() for at, line in enumerate(lines, 1)]
        feed.write_packs(spark.createDataFrame(rows, feed.PACK_SCHEMA), f"{scratch}/in", 4)
        for name, read, start in (
            ("all", feed.read_whole_files, feed.start_file_totals),
            ("upsert", feed.read_feed_stream, feed.start_file_totals_upsert),
            ("items", feed.read_feed_stream, feed.start_item_sales),
        ):
            start(read(spark, f"{scratch}/in", packed=True), f"{scratch}/ck-{name}", f"{scratch}/{name}", available_now=True).awaitTermination()
    assert len([name for name in os.listdir(f"{scratch}/in") if name.startswith("part-")]) <= 8
    for name in ("all", "upsert"):
        assert totals(feed.current_table(spark, f"{scratch}/{name}")) == expected
    rows = feed.current_table(spark, f"{scratch}/items", feed.SALES_SCHEMA, "Item_Id").collect()
    assert {r.Item_Id: (r.n_lines, r.units, r.revenue) for r in rows} == item_sales({**FILES, **more, **LATE})
