import time
from pathlib import Path
from urllib.parse import urlparse

from starcast.operators import als
from starcast.operators.als import AlsParams
from starcast.operators.blend import predict_blended, predict_knn_and_als
from starcast.operators.factors import FactorModel
from starcast.session import run_concurrently
from starcast.sources.storage import materialize, get_checkpoint_root
from tests.brute_force import assert_same_vectors, vectors_by_id
from tests.traffic import make_dense_ratings


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def list_scratch_tables(spark) -> set[str]:
    return {
        table.name
        for table in Path(urlparse(get_checkpoint_root(spark)).path).iterdir()
    }


def test_table_writes_clean_up_shuffle_files_and_restore_config(spark, folder):
    files_before = list_shuffle_files(spark)
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    df = spark.range(1_000).repartition(3)
    written_tables = run_concurrently(
        spark, lambda: materialize(df), lambda: folder.write("rows", df)
    )
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files(spark) - files_before
    assert [table.count() for table in written_tables] == [1_000, 1_000]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )


def test_fit_to_folder_saves_model_and_removes_scratch_tables(spark, folder):
    ratings = make_dense_ratings(spark, 300, 40, 5)
    params = AlsParams(iterations=1)
    expected = als.fit(ratings, params)
    tables_before = list_scratch_tables(spark)
    model = als.fit(ratings, params, folder)
    assert list_scratch_tables(spark) == tables_before
    assert_same_vectors(
        vectors_by_id(FactorModel.load(folder).users), vectors_by_id(expected.users)
    )
    assert_same_vectors(vectors_by_id(model.items), vectors_by_id(expected.items))


def test_blend_removes_scratch_tables_of_intermediate_models(spark):
    ratings = make_dense_ratings(spark, 300, 40, 8)
    params = AlsParams(iterations=1)
    train, pairs = (
        ratings.filter(f"(user_id + item_id) % 5 {op} 0") for op in (">", "=")
    )
    n_tables_before = len(list_scratch_tables(spark))
    predict_knn_and_als(train, pairs, params)
    n_final_model_tables = len(list_scratch_tables(spark)) - n_tables_before
    blended = predict_blended(train, pairs, als_params=params)
    assert len(list_scratch_tables(spark)) == n_tables_before + 2 * n_final_model_tables
    assert blended.filter("prediction IS NOT NULL").count() == pairs.count()


def test_retrain_to_folder_saves_model_and_removes_scratch_tables(spark, folder):
    ratings = make_dense_ratings(spark, 300, 40, 5)
    base_model = als.fit(ratings, AlsParams(iterations=1))
    expected = als.retrain(als.retrain(base_model, ratings, 1), ratings, 2)
    tables_before = list_scratch_tables(spark)
    model = als.retrain(base_model, ratings, 3, folder=folder)
    assert list_scratch_tables(spark) == tables_before
    assert_same_vectors(
        vectors_by_id(FactorModel.load(folder).users), vectors_by_id(expected.users)
    )
    assert_same_vectors(vectors_by_id(model.items), vectors_by_id(expected.items))
