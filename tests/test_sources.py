"""Input spreading and the shared work folder."""

from __future__ import annotations

from skyledger.session import new_run_folder, shared_root
from skyledger.sources import storage
from skyledger.sources.tables import spread


def test_thin_inputs_are_spread_and_wide_ones_kept(spark):
    cores = spark.sparkContext.defaultParallelism
    thin = spark.range(100).coalesce(1)
    assert spread(thin).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide) is wide
    assert sorted(r[0] for r in spread(thin).collect()) == list(range(100))


def test_work_folders_sit_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a.startswith(root + "/") and b.startswith(root + "/") and a != b


def _folders(spark, tmp_path, count):
    rows = spark.range(count).selectExpr("id", "concat('city ', id) AS city_name")
    storage.overwrite_partitioned(rows, str(tmp_path / "t"), ["city_name"])
    return rows, tmp_path / "t"


def test_small_table_with_many_folders_is_written_by_several_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    rows, path = _folders(spark, tmp_path, 400)
    writers = {f.name.split("-")[1] for f in path.glob("city_name=*/part-*")}
    assert len(writers) > 1
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize") == before
    stored = storage.read_layer(spark, str(path), rows.schema)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_folders_are_listed_by_few_tasks(spark, tmp_path):
    rows, path = _folders(spark, tmp_path, 60)
    context = spark.sparkContext
    context.setJobGroup("listing", "read a table with many folders")
    try:
        storage.read_layer(spark, str(path), rows.schema)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert sum(status.getStageInfo(s).numTasks for s in stages) <= context.defaultParallelism


def test_a_partition_folder_holds_data_files_only(spark, tmp_path):
    rows, path = _folders(spark, tmp_path, 20)
    storage.append_partitioned(rows, str(path), ["city_name"])
    storage.replace_partitions(rows.filter("id < 5"), str(path), ["city_name"])
    files = [f.name for f in path.glob("city_name=*/*")]
    assert len(files) == 5 + 2 * 15 and all(name.startswith("part-") for name in files)
    assert storage.read_layer(spark, str(path), rows.schema).count() == 35


def test_an_absent_table_is_empty_without_python(spark, tmp_path):
    schema = spark.range(1).selectExpr("id", "current_date() AS day", "'x' AS name").schema
    none = storage.read_layer_or_empty(spark, str(tmp_path / "absent"), schema)
    assert none.dtypes == [(f.name, f.dataType.simpleString()) for f in schema] and none.isEmpty()
    assert "RDD" not in none._jdf.queryExecution().executedPlan().toString()
