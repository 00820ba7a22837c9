"""Execution metrics for actions run in a local Spark session."""

from uuid import uuid4

from tests.support.settings import settings


def count_jobs(spark, action):
    """Return the number of Spark jobs that the action triggers."""
    sc, group_id = spark.sparkContext, uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setJobGroup("others", "")
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def count_bytes_read(spark, action):
    """Return the number of bytes that the action reads from local files."""
    fs_stats = (
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        .getGlobalStorageStatistics()
        .get("file")
    )
    bytes_before = fs_stats.getLong("bytesRead")
    action()
    return fs_stats.getLong("bytesRead") - bytes_before


def count_scans(spark, action, *paths):
    """Return the number of file scans per path in the plans that the action executes."""
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids():
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return {executions.apply(i).executionId() for i in range(executions.size())}

    ids_before = get_execution_ids()
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        action()
    plans = (
        status_store.planGraph(execution_id).allNodes()
        for execution_id in get_execution_ids() - ids_before
    )
    nodes = [plan.apply(i).desc() for plan in plans for i in range(plan.size())]
    return [
        sum(node.startswith("FileScan") and path in node for node in nodes)
        for path in paths
    ]
