"""Ingesting many small files must not launch one task per file."""

from quotesieve.streaming.treasury import TreasuryIngest
from tests.support.builders import TREASURY_HEADER, run
from tests.support.tables import save_tables, collect_tuples


def test_small_treasury_files_are_batched_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    run_ids = range(1, 4 * sc.defaultParallelism + 41)
    for run_id in run_ids:
        (run_dir := tmp_path / "inbox" / f"run_id={run_id}").mkdir(parents=True)
        (run_dir / "a.csv").write_text(
            f"{TREASURY_HEADER}\n{run_id},1,100", encoding="cp949"
        )
    data_dir = save_tables(tmp_path / "data", crawl_runs=list(map(run, run_ids)))
    job = TreasuryIngest(spark, str(tmp_path / "job"), data_dir)
    tracker = sc.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    conf_before = spark.conf.getAll

    query = job.start(str(tmp_path / "inbox"))
    assert query.id in [active.id for active in spark.streams.active]
    assert spark.conf.getAll == conf_before
    query.awaitTermination()

    job_ids = {
        *tracker.getJobIdsForGroup(),
        *tracker.getJobIdsForGroup(query.runId),
    } - job_ids_before
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(run_ids) / 2
    assert collect_tuples(job.table.read(), "code", "run_id") == [
        (f"{run_id:06}", run_id) for run_id in run_ids
    ]
