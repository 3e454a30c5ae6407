"""Later calls read the inputs anew, and landing files are judged and found strictly."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from chanlake import schemas, session
from chanlake.operators import ingest, reports
from chanlake.sources.landing import read_landing_files
from chanlake.sources.tables import ParquetTable

GOOD = '[{"id": 1, "date": "2025-12-01T10:00:00+00:00"}]'


def landing(spark, *contents):
    when = dt.datetime(2025, 12, 1)
    rows = [(f"landing/w0/m/2025-12-01/f{i}.json", when, len(c), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, schemas.LANDING_FILES)


# Contents made up for this test.
@pytest.mark.parametrize(("content", "reason"), [
    (GOOD, None),
    (GOOD + " \n", None),
    (GOOD + " " + GOOD, "not_json_array"),
    (GOOD[:-1] + "] oops ]", "not_json_array"),
    ("[{'id': 1, 'date': null}]", "not_json_array"),
    (GOOD + ',"b":[1]', "not_json_array"),
    (GOOD + ',"a":[1]', "not_json_array"),
    (json.dumps(['{"id": 1, "date": null}']), "missing_key"),
    ('[{"id": "x", "date": null}]', "bad_value"),
    ("{}", "not_json_array"),
    ('[{"id": 1, "date": null, "views": NaN}]', "not_json_array"),
    ('[{"id": "x", "date": null, "id": 1}]', None),
    ('[{"id": 1, "date": null, "id": "x"}]', "bad_value"),
    ("[]", None),
])
def test_content_must_be_one_array_of_objects(spark, content, reason):
    assert ingest.parse_landing(landing(spark, content)).first()["reason"] == reason


def test_new_files_are_seen_in_the_same_session(spark, tmp_path):
    def write(name, id_):
        folder = tmp_path / "2025-12-01"
        folder.mkdir(exist_ok=True)
        (folder / f"{name}.json").write_text(json.dumps([{"id": id_, "date": None}]))

    cached = set(spark.sparkContext._jsc.getPersistentRDDs())
    table = ParquetTable(f"{tmp_path}/raw", schemas.RAW_MESSAGES).ensure(spark)
    write("a", 1)
    read = lambda: ingest.parse_landing(read_landing_files(spark, str(tmp_path), day="2025-12-01"))
    ingest.load_report(read(), table.read(spark)).collect()
    write("b", 2)
    assert sorted(r.id for r in ingest.load_messages(ingest.landing_elements(read()), table).collect()) == [1, 2]
    assert ingest.load_messages(ingest.landing_elements(read()), table).count() == 0
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached


def test_a_day_is_found_at_any_depth(spark, tmp_path):
    for folder in ("2025-12-01", "w1/2025-12-01", "1/2/3/4/5/2025-12-01", "a/b/c/d/e/f/2025-12-02"):
        os.makedirs(tmp_path / folder)
        (tmp_path / folder / "shop.json").write_text(GOOD)
    count = lambda day: read_landing_files(spark, str(tmp_path), day=day).count()
    assert (count("2025-12-01"), count("2025-12-02"), count("2025-12-03")) == (3, 1, 0)
    at_one = lambda day: read_landing_files(spark, str(tmp_path), day=day, depth=1).count()
    assert at_one("2025-12-01") == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        at_one("2025-12-02")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_landing_files(spark, f"{tmp_path}/missing", day="2025-12-01").count()


def test_classes_over_half_a_percent_are_reported(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") < 60, "rare").otherwise("common").alias("object_class"))
    assert {r["product"] for r in reports.top_products_approx(rows).collect()} == {"rare", "common"}


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
