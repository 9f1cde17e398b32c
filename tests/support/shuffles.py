"""Helpers for measuring shuffle writes from Spark's stage metrics."""


def measure_shuffle_rows(spark, action):
    """Run ``action`` and return the number of shuffle records written."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the number of shuffle bytes written."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action):
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]
