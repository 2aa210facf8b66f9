"""Loading delivered files: bad files rejected whole, gap-free keys, defaults and the name bound."""

import os
import random
import re
import tempfile

from pyspark.sql import functions as F

from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS
from emberline.sources import incremental, loader, publish
from emberline.sources.delimited import parse_truck_lines, with_fields


def _lines(spark, files):
    rows = [(path, n + 1, line) for path, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_number long, line string")


GOOD_A = ['1,"2024-07-24 14:00:00",39.7659,-121.745,2,3.8,300', '1,2024-07-24 14:30:00,39.77,-121.74,,,', "\\."]
GOOD_B = ['2,"2024-07-24 15:00:00",39.1,-121.1,5,4.5,9999']
# Made-up faulty deliveries: text in a number, a missing field, an impossible date.
BAD = ['3,"2024-07-24 15:00:00",39.1,-121.1,5,4.5,650C', '3,"2024-02-30 10:00:00",1,2,3,4,5', '3,1,2']


def test_bad_files_load_nothing_and_keys_follow_path_then_line(spark):
    lines = _lines(spark, {"in/b.csv": GOOD_B, "in/a.csv": GOOD_A, "in/c.csv": BAD})
    rows, rejected = loader.fire_rows(lines)
    got = sorted(rows.collect(), key=lambda r: r.fire_location_id)
    assert [r.fire_location_id for r in got] == [1, 2, 3]
    assert [r.event_id for r in got] == [1, 1, 2]
    assert got[1].wind_direction is None and got[1].sensor_temp_degrees_celsius is None
    assert [r.file_path for r in rejected.collect()] == ["in/c.csv"]


def test_truck_defaults_and_name_bound(spark):
    ok_name = "N" * 50
    long_name = "Ñ" * 51
    lines = _lines(spark, {"t/1.csv": [f'5,"2024-07-24 14:00:00",,,"{ok_name}",39.7,-121.7',
                                       '5,"2024-07-24 14:00:00",100,200,"Engine, 7 ",39.7,-121.7'],
                           "t/2.csv": [f'5,"2024-07-24 14:00:00",1,2,"{long_name}",39.7,-121.7']})
    rows, rejected = loader.truck_rows(lines)
    got = sorted(rows.collect(), key=lambda r: r.fire_truck_id)
    assert len(got) == 2 and all(r.valid for r in got)
    assert got[0].litres_of_water is None and got[0].fire_truck_name == ok_name
    assert got[1].fire_truck_name == "Engine, 7 "
    assert [r.file_path for r in rejected.collect()] == ["t/2.csv"]
    reasons = parse_truck_lines(lines).where(F.col("reason").isNotNull()).collect()
    assert len(reasons) == 1 and "longer than 50" in reasons[0].reason


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "fire_truck_id long, litres_of_water long")
    out = loader.with_defaults(df, {"litres_of_water": 1893, "litres_of_fuel": 1500, "valid": True}).first()
    assert out.litres_of_water is None and out.litres_of_fuel == 1500 and out.valid is True


def test_failed_reload_keeps_previous_version(spark):
    root = tempfile.mkdtemp(prefix="emberline-table-")
    first = _lines(spark, {"in/a.csv": GOOD_A})
    loader.reload_fire_table(spark, first, root)
    loader.reload_fire_table(spark, first, root)
    assert publish.read_current(spark, root, FIRE_EVENTS).count() == 2
    broken = spark.createDataFrame([("in/x.csv", 1, "1,2024-07-24 14:00:00,1,1,1,1,1")],
                                   "file_path string, line_number long, line string").withColumn(
        "line_number", F.col("line_number") / F.lit(0))
    try:
        loader.reload_fire_table(spark, broken, root)
    except Exception:
        pass
    assert publish.read_current(spark, root, FIRE_EVENTS).count() == 2


def test_incremental_load_is_exactly_once(spark):
    root = tempfile.mkdtemp(prefix="emberline-incremental-")
    day1 = _lines(spark, {"in/a.csv": GOOD_A, "in/c.csv": BAD})
    incremental.load_new_files(spark, day1, root, "readings")
    os.makedirs(os.path.join(root, "run-interrupted"), exist_ok=True)
    day2 = _lines(spark, {"in/a.csv": GOOD_A, "in/c.csv": BAD, "in/b.csv": GOOD_B, "in/b-resend.csv": GOOD_B})
    incremental.load_new_files(spark, day2, root, "readings")
    incremental.load_new_files(spark, day2, root, "readings")
    table = incremental.read_loaded(spark, root, "readings").collect()
    assert len(table) == 4
    assert sorted(r.fire_location_id for r in table) == [1, 2, 3, 4]
    log = incremental.commit_log(spark, root)
    assert log.where("status = 'rejected'").select("file_path").distinct().count() == 1


def test_csv_files_load_in_path_then_line_order(spark):
    from emberline.sources.files import load_csv, read_delivered_lines
    folder = tempfile.mkdtemp(prefix="emberline-csv-")
    for name, lines in {"b.csv": GOOD_B, "a.csv": GOOD_A, "c.csv": BAD}.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    numbered = {(os.path.basename(r.file_path), r.line_number): r.line for r in read_delivered_lines(spark, folder).collect()}
    assert numbered[("a.csv", 3)] == "\\." and numbered[("c.csv", 1)] == BAD[0]
    rows, rejected = load_csv(spark, folder, "readings")
    got = sorted(rows.collect(), key=lambda r: r.fire_location_id)
    assert [r.event_id for r in got] == [1, 1, 2]
    assert [os.path.basename(r.file_path) for r in rejected.collect()] == ["c.csv"]


def test_line_numbers_hold_across_many_splits_of_one_file(spark):
    from emberline.sources.files import read_delivered_lines
    from emberline.sources.keys import number_rows
    folder = tempfile.mkdtemp(prefix="emberline-split-")
    lines = [f"line {i:05d} " + "x" * (i % 37) for i in range(1, 6001)]
    with open(os.path.join(folder, "big.txt"), "w") as out:
        out.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.txt"), "w") as out:
        out.write("first\nsecond\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_delivered_lines(spark, folder)
        splits = (spark.read.text(os.path.join(folder, "big.txt"))
                  .select(F.col("_metadata.file_block_start")).distinct().count())
        assert splits > 10
        rows = got.collect()
        keyed = number_rows(got, "k", start=10, block_lines=700).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = {r.line_number: r.line for r in rows if r.file_path.endswith("big.txt")}
    assert big == {i: line for i, line in enumerate(lines, start=1)}
    assert sorted((r.line_number, r.line) for r in rows if r.file_path.endswith("small.txt")) == [
        (1, "first"), (2, "second")]
    order = sorted(keyed, key=lambda r: (r.file_path, r.line_number))
    assert [r.k for r in order] == list(range(10, 10 + len(order)))


def test_a_line_of_many_quoted_fields_is_bad_and_others_load(spark):
    lines = _lines(spark, {"in/a.csv": GOOD_A, "in/long.csv": ['"x",' * 100_000 + '"'], "in/q.csv": ['1,"2024-07-24 14:00:00",1,2,3,4,5"']})
    rows, rejected = loader.fire_rows(lines)
    assert rows.count() == 2 and sorted(r.file_path for r in rejected.collect()) == ["in/long.csv", "in/q.csv"]


def test_commas_split_where_an_even_number_of_quotes_follows(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice('",a ') for _ in range(rng.randrange(14))) for _ in range(400)]
    got = with_fields(spark.createDataFrame([(t,) for t in texts], "line string")).collect()
    assert {r.line: r._parts for r in got} == {t: re.split(r',(?=(?:[^"]*"[^"]*")*[^"]*$)', t) for t in texts}


def test_resent_files_replace_their_originals_and_the_outdated_table_goes(spark):
    root = tempfile.mkdtemp(prefix="emberline-resent-")
    row = lambda event: f'{event},"2024-07-24 14:00:00",1,2,3,4,5'
    files = {"in/a.csv": [row(1)], "in/a-resend.csv": [row(2)] * 2, "in/a-resend-resend.csv": BAD,  # the last sending is bad
             "in/b.csv": BAD, "in/b-resend.csv": [row(3)], "in/B.csv": [row(4)], "in/c-resend.csv": [row(5)],
             "in/d.csv": [row(6)], "in/d-resend.csv": ["\\."], "in/e.csv.csv": [row(7)], "in/e-resend.csv.csv": [row(8)]}
    lines = _lines(spark, files)
    loader.load_fire_readings(spark, lines.where("file_path = 'in/a.csv'"), root)
    os.makedirs(f"{root}/version-of-someone-else")
    for _ in range(2):
        table = loader.apply_resent_files(spark, lines, root)
        assert [r.event_id for r in table.orderBy("fire_location_id").collect()] == [4, 2, 2, 3, 5, 8, 7]
    replaced = {(r.file_path, r.replaced_by) for r in spark.read.parquet(f"{root}/_replaced").collect()}
    assert replaced == {("in/a.csv", "in/a-resend.csv"), ("in/b.csv", "in/b-resend.csv"), ("in/d.csv", "in/d-resend.csv")}
    assert spark.read.parquet(f"{root}/_rejected").select("file_path").distinct().count() == 2
    assert sorted(f.partition("-")[0] for f in os.listdir(root) if f.startswith("version-")) == ["version"] * 2
    assert os.path.isdir(f"{root}/version-of-someone-else")
