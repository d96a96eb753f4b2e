"""How learners move through the structure of a course."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.operators.analytics import half_hour, session_starts
from clickpulse.sources.tables import ensure_checkpoint_dir, stored


def chapter_contents(objects: DataFrame) -> DataFrame:
    """Every (course_id, chapter_id, module_id) where the chapter holds the module at any depth, itself included.

    Each pass follows the `children` of the ids reached last, and ends when they
    lead to nothing new, so loops and shared modules do no harm. It takes as many
    passes as the structure is deep.
    """
    ensure_checkpoint_dir(objects.sparkSession)
    children = objects.select("course_id", "module_id", F.explode(F.split("children", " ")).alias("child_id"))
    children = children.where("child_id != ''").distinct().checkpoint()
    last = objects.where("category = 'chapter'").select("course_id", F.col("module_id").alias("chapter_id"), "module_id").distinct().checkpoint()
    held = last
    while not last.isEmpty():
        found = last.join(children, ["course_id", "module_id"]).select("course_id", "chapter_id", F.col("child_id").alias("module_id"))
        last = found.distinct().join(held, ["course_id", "chapter_id", "module_id"], "left_anti").checkpoint()
        held = held.union(last)
    return held


def chapter_reach(log: DataFrame, enrollments: DataFrame, objects: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Per course chapter: its release, the modules it holds, and the events and
    distinct enrollments that touched any of them.

    The log is reduced to one row per enrollment and object before it meets
    enrollments and chapters, so an enrollment with very many rows is no burden.
    """
    held = chapter_contents(objects)
    touches = log.where(F.col("object").isNotNull()).groupBy(key, "object").agg(F.count(F.lit(1)).alias("events"))
    touched = (
        touches.join(enrollments.select(key, "course_id"), key)
        .withColumnRenamed("object", "module_id")
        .join(held, ["course_id", "module_id"])
        .groupBy("course_id", "chapter_id", key)
        .agg(F.sum("events").alias("events"))
        .groupBy("course_id", "chapter_id")
        .agg(F.count(F.lit(1)).alias("active_enrollments"), F.sum("events").alias("events"))
    )
    chapters = objects.where("category = 'chapter'").groupBy("course_id", F.col("module_id").alias("chapter_id")).agg(F.min("start").alias("released"))
    sizes = held.groupBy("course_id", "chapter_id").agg(F.count(F.lit(1)).alias("modules"))
    both = ["course_id", "chapter_id"]
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active_enrollments", "events")]
    return chapters.join(sizes, both).join(touched, both, "left").select(*both, "released", "modules", *counts)


def module_numbers(log: DataFrame) -> DataFrame:
    """Every distinct `object` of the log with a `number`, in code point order.

    Sorting and sending on numbers takes a fraction of the disk that the long ids take.
    """
    objects = log.select("object").where("object IS NOT NULL").distinct().orderBy("object")
    return stored(objects.withColumn("number", F.monotonically_increasing_id()))


def module_visits(log: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """The visits of each enrollment, one row each: the `module` and the
    `next_module`, which is null where a study session ends.

    `log` holds the key, `time` and `module`, a number that follows the order of
    modules. Neighbouring rows of one module are one visit; rows of the same time follow
    the order of their modules. Rows are put in order within half-hours of the clock
    only. The last one of a half-hour leads to the first module of the session's
    next half-hour, so even an endless session is spread over many tasks.
    """
    timed = log.where(F.col("time").isNotNull()).select(key, half_hour().alias("half_hour"), "time", "module")
    timed = timed.repartition(key, "half_hour")
    in_order = Window.partitionBy(key, "half_hour").orderBy("time", "module")
    rows = timed.where("module IS NOT NULL").withColumn("next_module", F.lead("module").over(in_order))
    steps = rows.where("next_module != module").select(key, "module", "next_module")

    row = F.when(F.col("module").isNotNull(), F.struct("time", "module"))
    cells = timed.groupBy(key, "half_hour").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.min(row)["module"].alias("first_module"), F.max(row)["module"].alias("module")
    )
    by_key = Window.partitionBy(key).orderBy("first")
    sessions = cells.drop("half_hour").withColumn("starts", session_starts(by_key)).withColumn("session_number", F.sum("starts").over(by_key))
    by_session = Window.partitionBy(key, "session_number").orderBy("first")
    ends = sessions.where("module IS NOT NULL").withColumn("next_module", F.lead("first_module").over(by_session))
    return steps.union(ends.where("NOT (module <=> next_module)").select(key, "module", "next_module"))


def module_transitions(log: DataFrame, enrollments: DataFrame, key: str = "enrollment_id") -> DataFrame:
    """Per course and module: how often learners open each next module, or stop
    (null), with the share of the module's visits. Unknown enrollments have a null course."""
    numbers = module_numbers(log)
    numbered = log.select(key, "time", "object").join(numbers, "object", "left").select(key, "time", F.col("number").alias("module"))
    visits = module_visits(numbered, key).join(enrollments.select(key, "course_id"), key, "left")
    counts = visits.groupBy("course_id", "module", "next_module").agg(F.count(F.lit(1)).alias("visits"))
    whole = F.sum("visits").over(Window.partitionBy("course_id", "module"))
    shares = counts.withColumn("share", F.col("visits") / whole)
    named = shares.join(numbers.toDF("module_id", "module"), "module").join(numbers.toDF("next_module_id", "next_module"), "next_module", "left")
    return named.select("course_id", "module_id", "next_module_id", "visits", "share")
