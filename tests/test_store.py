"""Test that store updates commit atomically and that scratch directories are isolated."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from casemill.scratch import clear_scratch, job_scratch, materialize, new_scratch_path
from casemill.session import default_settings, parallel_map
from casemill.sources.store import Store
from tests.comparing import collect_sorted


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"SELECT * FROM VALUES {values} AS t(year, name)")


def test_overwrite_append_and_partition_overwrite(store, rows):
    store.save("t", rows("(1, 'old')"), ["year"])
    assert collect_sorted(
        store.save("t", rows("(2, 'a'), (3, 'b'), (4, 'c')"), ["year"])
    ) == [(2, "a"), (3, "b"), (4, "c")]
    with store.update() as update:
        update.drop_paths("t", store.folders_of("t", [(2,), (3,), (9,)]))
        update.append("t", rows("(2, 'x'), (4, 'y')"), ["year"])
    assert collect_sorted(store.read("t")) == [(2, "x"), (4, "c"), (4, "y")]
    assert collect_sorted(store.read("t", store.folders_of("t", [(2,), (9,)]))) == [
        (2, "x")
    ]
    store.compact("t")
    assert (
        collect_sorted(store.read("t")) == [(2, "x"), (4, "c"), (4, "y")]
        and len(store.read("t").inputFiles()) == 2
    )


def test_upserts_do_not_rewrite_files_until_compaction(store, rows):
    original_files = store.save(
        "t", rows("(1, 'a'), (2, 'b'), (3, 'c'), (3, 'c again'), (NULL, 'd')")
    ).inputFiles()
    with store.update() as update:
        update.upsert("t", rows("(3, 'x'), (NULL, 'y'), (5, 'z')"), ["year"])
    with store.update() as update:
        update.upsert(
            "t", rows("(5, 'later')"), ["year"], replaced=rows("(2, ''), (5, '')")
        )
    expected = [(None, "y"), (1, "a"), (3, "x"), (5, "later")]
    assert collect_sorted(store.read("t")) == expected and set(original_files) < set(
        store.read("t").inputFiles()
    )

    store.compact("t")
    store.remove_superseded()
    assert (
        collect_sorted(store.read_folder("t"))
        == collect_sorted(store.read("t"))
        == expected
    )
    assert (
        len(store.read("t").inputFiles()) == 1
        and store.tables() == ["t"]
        and not store.superseded_loads()
    )


def test_merge_recent_loads_preserves_rows_and_previously_merged_files(store, rows):
    def upsert_and_merge(*batches: str) -> list[str]:
        for batch in batches:
            with store.update() as update:
                update.upsert("t", rows(batch), ["year"])
        store.merge_recent_loads()
        return store.read_with_replaced("t").inputFiles()

    first_files = upsert_and_merge("(1, 'a'), (2, 'a'), (3, 'a')", "(2, 'b')")
    second_files = upsert_and_merge("(3, 'c'), (4, 'c')", "(4, 'd')")
    assert collect_sorted(store.read("t")) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert (
        len(first_files) == 1
        and len(second_files) == 2
        and first_files[0] in second_files
    )


def test_reader_sees_commits_from_other_writers(spark, store, rows, tmp_path):
    store.save("t", rows("(1, 'a')"))
    for name in "bc":
        Store(spark, str(tmp_path)).save("t", rows(f"(1, '{name}')"))
    assert collect_sorted(store.read("t")) == [(1, "c")]


def test_failed_update_is_not_committed(store, rows):
    store.save("t", rows("(1, 'a')"))
    with pytest.raises(OSError), store.update() as update:
        update.replace("t", rows("(1, 'b')"))
        update.replace("other", rows("(1, 'c')"))
        update.progress["done"] = True
        raise OSError
    assert collect_sorted(store.read("t")) == [(1, "a")]
    assert "other" not in store and store.progress("done") is None


def test_overwrite_marks_loads_superseded_without_deleting_files(store, rows, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("someone else's")
    original_df = store.save("t", rows("(1, 'a')"))
    store.save("t", original_df.union(original_df))
    assert (
        collect_sorted(original_df) == [(1, "a")]
        and (tmp_path / "t" / "notes.txt").exists()
    )
    assert [Path(load).name for load in store.superseded_loads()] == [
        Path(original_df.inputFiles()[0]).parent.name
    ]


def test_remove_superseded_deletes_only_loads_from_current_process(
    store, rows, tmp_path
):
    rows("(0, 'of an earlier run')").write.parquet(
        str(tmp_path / "other" / "load=earlier")
    )
    store.save("other", rows("(1, 'a')"))
    for name in "ab":
        store.save("t", rows(f"(1, '{name}')"), ["year"])
    (tmp_path / "t" / "_notes.txt").write_text("someone else's")
    store.remove_superseded()
    assert collect_sorted(store.read_folder("t").select("year", "name")) == [(1, "b")]
    assert (tmp_path / "t" / "_notes.txt").exists() and store.superseded_loads() == [
        f"{tmp_path}/other/load=earlier"
    ]


def test_compaction_writes_files_near_target_size(spark, store):
    store.save(
        "t",
        spark.range(100_000).selectExpr(
            "int(id % 10 = 0) AS year", "xxhash64(id) AS noise"
        ),
        ["year"],
    )
    store.compact("t", file_bytes=200_000)
    sizes = [
        Path(urlsplit(file).path).stat().st_size
        for file in store.read("t").inputFiles()
    ]
    assert (
        4 <= len(sizes) <= 6
        and max(sizes) < 250_000
        and store.read("t").count() == 100_000
    )


def test_append_rejects_schema_mismatch(store, rows):
    store.save("t", rows("(1, 'a')"))
    with pytest.raises(ValueError, match="columns"), store.update() as update:
        update.append("t", rows("(1, 2)"))


def test_concurrent_write_conflict_raises(store, rows):
    with pytest.raises(FileExistsError), store.update():
        store.save("t", rows("(1, 'a')"))
    assert "t" in store


def test_reading_unknown_table_raises(store):
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


def simulate_other_application(spark, master, checkpoint_dir):
    """Return a stub session for a second Spark application, since a process can only run one."""
    context = SimpleNamespace(
        applicationId=f"{master} {checkpoint_dir}",
        master=master,
        getCheckpointDir=lambda: None,
    )
    settings = {"spark.checkpoint.dir": checkpoint_dir}
    return SimpleNamespace(
        sparkContext=context,
        conf=settings,
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )


def test_clear_scratch_removes_only_application_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    stub_session = simulate_other_application(spark, "yarn", str(tmp_path))
    Path(new_scratch_path(stub_session, "step")).mkdir(parents=True)
    assert len(list(tmp_path.iterdir())) == 2
    clear_scratch(stub_session)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_job_scratch_removes_only_files_from_job_and_its_threads(spark):
    existing_df = materialize(spark.range(3))
    with job_scratch(spark):
        job_dfs = [
            materialize(existing_df),
            *parallel_map(spark, materialize, [existing_df]),
        ]
        files = [Path(urlsplit(df.inputFiles()[0]).path) for df in job_dfs]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_scratch_on_cluster_requires_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(simulate_other_application(spark, "yarn", None), "step")


def test_user_config_overrides_default_settings(spark, configure):
    user_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    configure(user_key, "1")
    with default_settings(spark, {user_key: "2", unset_key: "2"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("1", "2")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("1", "0")
