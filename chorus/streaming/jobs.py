"""Stream jobs: each starts its queries over stream folders, runs them until the
available input is processed and returns the stored result.

``comments`` and ``labels`` are folders of landed parquet files (the
comment stream and the outside label stream); ``data_dir`` holds the
lookup tables and labelled samples. All outputs, checkpoints and
quarantine tables go to ``folder``: a job called again with the same folder
goes on where it stopped. Without one, each call begins anew in a fresh
folder below the shared checkpoint folder. Pass a ``trigger`` such as
``{"processingTime": "1 minute"}`` to run live, until the query is stopped.
A trigger takes all files that have arrived; set the session's
``spark.chorus.maxFilesPerTrigger`` to work through a backlog in steps.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import strict_long
from chorus.operators import keywords as K
from chorus.operators import language as L
from chorus.operators import records
from chorus.operators import sentiment as SE
from chorus.plans import inputs
from chorus.schemas import COMMENT_FIELDS, COMMENT_RECORD, KEYWORD_RECORD
from chorus.session import work_dir
from chorus.sources.avro_store import read_comment_stream, read_keyword_stream, write_comments, write_keywords
from chorus.sources.label_text import read_label_stream, write_labels
from chorus.streaming import live_counts as LC
from chorus.streaming import mood as M
from chorus.streaming import reports as R
from chorus.streaming import services as S
from chorus.streaming.csv_landing import CsvLanding
from chorus.streaming.io import CATCH_UP, BatchTable, comment_stream, label_stream, run_available, run_chain

FILES_SETTING = "spark.chorus.maxFilesPerTrigger"


def _max_files(spark: SparkSession) -> int | None:
    """How many landed files a trigger may take: all there are, unless the session sets a limit."""
    limit = spark.conf.get(FILES_SETTING, None)
    return int(limit) if limit else None


def _dirs(spark: SparkSession, name: str, folder: str | None = None) -> tuple[BatchTable, BatchTable, str]:
    root = folder or work_dir(spark, f"streams/{name}")
    return BatchTable(f"{root}/out"), BatchTable(f"{root}/quarantine"), f"{root}/checkpoint"


def _profiles(spark, data_dir):
    samples = L.clean_samples(inputs.table(spark, data_dir, "lang_samples"))
    return L.language_profile_fit(samples).checkpoint(eager=True)


def language_service(spark, data_dir):
    return S.language_enricher(_profiles(spark, data_dir), inputs.table(spark, data_dir, "lang_names"))


def sentiment_service(spark, data_dir):
    return S.sentiment_enricher(inputs.table(spark, data_dir, "sentiment_lexicon"))


def keyword_service(spark, data_dir):
    return S.keyword_enricher(inputs.table(spark, data_dir, "stop_words"))


def _run_service(spark, comments, enrich, name, folder, trigger) -> DataFrame:
    out, quarantine, checkpoint = _dirs(spark, name, folder)
    run_available(
        S.start_service(
            comment_stream(spark, comments, max_files=_max_files(spark)), enrich, out, quarantine, checkpoint, trigger
        )
    )
    return out.read(spark).drop("batch_id")


def language_enrich_stream(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_service(spark, comments, language_service(spark, data_dir), "language_service", folder, trigger)


def sentiment_enrich_stream(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_service(spark, comments, sentiment_service(spark, data_dir), "sentiment_service", folder, trigger)


def keyword_enrich_stream(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _run_service(spark, comments, keyword_service(spark, data_dir), "keyword_service", folder, trigger)


def stream_fanout(spark: SparkSession, comments: str, data_dir: str) -> DataFrame:
    """Three independent consumers of one stream, each with its own checkpoint
    and output; their outputs are combined by record position once all three
    have caught up."""
    services = {
        "lang": language_service(spark, data_dir),
        "sentiment": sentiment_service(spark, data_dir),
        "keywords": keyword_service(spark, data_dir),
    }
    started = {}
    for name, enrich in services.items():
        out, quarantine, checkpoint = _dirs(spark, f"fanout_{name}")
        q = S.start_service(
            comment_stream(spark, comments, max_files=_max_files(spark)), enrich, out, quarantine, checkpoint
        )
        started[name] = (q, out)
    for q, _ in started.values():
        run_available(q)
    pos = ["log_partition", "log_offset"]
    lang = started["lang"][1].read(spark).select(*pos, "id", "lang")
    sent = started["sentiment"][1].read(spark).select(*pos, "sentiment")
    kw = started["keywords"][1].read(spark).select(*pos, "keywords")
    return lang.join(sent, pos).join(kw, pos)


def stream_resume(spark: SparkSession, comments: str, data_dir: str) -> DataFrame:
    """Run the keyword service live, stop it after its first micro-batch,
    then restart it from the same checkpoint and run it to the end."""
    out, quarantine, checkpoint = _dirs(spark, "resume")
    enrich = keyword_service(spark, data_dir)
    first = S.start_service(
        comment_stream(spark, comments, max_files=_max_files(spark)),
        enrich,
        out,
        quarantine,
        checkpoint,
        {"processingTime": "1 second"},
    )
    while first.isActive and not first.recentProgress:
        time.sleep(0.5)
    if first.exception() is not None:
        raise first.exception()
    first.stop()
    run_available(
        S.start_service(
            comment_stream(spark, comments, max_files=_max_files(spark)), enrich, out, quarantine, checkpoint
        )
    )
    return out.read(spark).drop("batch_id")


def comment_stream_subscribe(spark: SparkSession, comments: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Every stored record, replays and undecodable ones included, via a file sink."""
    root = folder or work_dir(spark, "streams/subscribe")
    q = (
        comment_stream(spark, comments, max_files=_max_files(spark))
        .writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or CATCH_UP))
        .start()
    )
    run_available(q)
    return spark.read.parquet(f"{root}/out")


def comment_stream_publish(spark: SparkSession, comments: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Publish each decodable record once per position to an append-only folder."""
    root = folder or work_dir(spark, "streams/publish")
    published = (
        comment_stream(spark, comments, max_files=_max_files(spark))
        .where(F.col("corrupt_record").isNull())
        .dropDuplicates(["log_partition", "log_offset"])
        .select(*[f.name for f in COMMENT_RECORD.fields])
    )
    q = (
        published.writeStream.format("parquet")
        .option("path", f"{root}/comments")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or CATCH_UP))
        .start()
    )
    run_available(q)
    return spark.read.schema(COMMENT_RECORD).parquet(f"{root}/comments")


def typed_stream_view(spark: SparkSession, labels: str, name: str = "sentiment_labels") -> DataFrame:
    """Declare a typed view over the label stream (twice) and store ``SELECT *``."""
    root = work_dir(spark, "streams/view")
    for _ in range(2):
        label_stream(spark, labels, max_files=_max_files(spark)).select(
            "msg_key", "sentiment"
        ).createOrReplaceTempView(name)
    q = (
        spark.sql(f"SELECT * FROM {name}")
        .writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    return spark.read.parquet(f"{root}/out")


def derived_stream(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The keyword stream exploded to one keyword per row, stored as its own stream.

    Two queries: the keyword service, and one that follows what it publishes.
    Both keep their progress in ``folder``.
    """
    folder = folder or work_dir(spark, "streams/exploded_keywords")
    out, quarantine, checkpoint = _dirs(spark, "derived", folder)

    def start_exploded():
        exploded = out.read_stream(spark, KEYWORD_RECORD).select(
            "log_partition", "log_offset", "id", F.posexplode("keywords").alias("pos", "keyword")
        )
        query = exploded.writeStream.format("parquet").option("path", f"{folder}/stream")
        return query.option("checkpointLocation", f"{folder}/stream-checkpoint").trigger(**(trigger or CATCH_UP)).start()

    source = comment_stream(spark, comments, max_files=_max_files(spark))
    service = keyword_service(spark, data_dir)
    run_chain([lambda: S.start_service(source, service, out, quarantine, checkpoint, trigger), start_exploded], trigger)
    return spark.read.parquet(f"{folder}/stream")


def stream_dedupe_comments(spark: SparkSession, comments: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    changes, _, checkpoint = _dirs(spark, "dedupe", folder)
    run_available(
        R.start_stream_dedupe(comment_stream(spark, comments, max_files=_max_files(spark)), changes, checkpoint, trigger)
    )
    return R.dedupe_result(spark, changes)


def _values_of(spark: SparkSession, data_dir: str, kind: str):
    """How the values of comments are found: their ``language``, ``sentiment`` or ``keywords``."""
    if kind == "language":
        profiles, names = _profiles(spark, data_dir), inputs.table(spark, data_dir, "lang_names")
        return lambda comments: L.language_enrich(comments, profiles, names).select("id", F.array("lang").alias("values"))
    if kind == "sentiment":
        lexicon = inputs.table(spark, data_dir, "sentiment_lexicon")
        return lambda comments: SE.sentiment_classify(comments, lexicon).select("id", F.array("sentiment").alias("values"))
    stop_words = inputs.table(spark, data_dir, "stop_words")
    return lambda comments: K.extract_keywords(comments, stop_words).withColumnRenamed("keywords", "values")


def live_counts(spark: SparkSession, comments: str, data_dir: str, kind: str, folder: str, trigger: dict | None = None, top: int | None = None):
    """The queries that keep the number of comments per language, sentiment class or keyword current.

    Returns how to start them, one after another, with the totals and the
    list of the ``top`` values that they keep in ``folder``.
    """
    values, moves, quarantine = (BatchTable(f"{folder}/{name}") for name in ("out", "moves", "quarantine"))
    totals, best = LC.Totals(f"{folder}/totals"), LC.TopList(f"{folder}/top", top) if top else None
    enrich = S.value_enricher(_values_of(spark, data_dir, kind))
    source = lambda: comment_stream(spark, comments, max_files=_max_files(spark))
    starts = [
        lambda: S.start_service(source(), enrich, values, quarantine, f"{folder}/checkpoint", trigger),
        lambda: LC.start_moves(values.read_stream(spark, LC.VALUES), moves, f"{folder}/moves-checkpoint", trigger),
        lambda: LC.start_totals(spark, moves, totals, f"{folder}/totals-checkpoint", trigger, best),
    ]
    return starts, totals, best


def _live_totals(spark, comments, data_dir, kind, folder, trigger) -> DataFrame:
    starts, totals, _ = live_counts(spark, comments, data_dir, kind, folder or work_dir(spark, f"streams/{kind}_counts"), trigger)
    run_chain(starts, trigger)
    return totals.read(spark)


def stream_keyword_counts(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    counts = _live_totals(spark, comments, data_dir, "keywords", folder, trigger)
    return counts.select(F.col("value").alias("keyword"), "qty", F.col("first.id").alias("first_id"))


def stream_top_keywords_report(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    folder = folder or work_dir(spark, "streams/top_keywords")
    starts, _, top = live_counts(spark, comments, data_dir, "keywords", folder, trigger, top=K.TOP_KEYWORDS)
    run_chain(starts, trigger)
    return top.read(spark).withColumnRenamed("value", "keyword")


def stream_language_report(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _live_totals(spark, comments, data_dir, "language", folder, trigger).select(F.col("value").alias("lang"), "qty")


def stream_sentiment_report(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    return _live_totals(spark, comments, data_dir, "sentiment", folder, trigger).select(F.col("value").alias("sentiment"), "qty")


def stream_sentiment_label_counts(spark: SparkSession, labels: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Live comments per outside label class, each key counted with its latest label."""
    folder = folder or work_dir(spark, "streams/label_counts")
    moves, totals = BatchTable(f"{folder}/moves"), LC.Totals(f"{folder}/totals")
    events = lambda: R.label_events(label_stream(spark, labels, max_files=_max_files(spark)))
    values = lambda: events().select("id", "log_partition", "log_offset", F.array("sentiment").alias("values"))
    run_chain(
        [
            lambda: LC.start_moves(values(), moves, f"{folder}/checkpoint", trigger, latest=True),
            lambda: LC.start_totals(spark, moves, totals, f"{folder}/totals-checkpoint", trigger),
        ],
        trigger,
    )
    return totals.read(spark).select(F.col("value").alias("sentiment"), "qty")


def stream_mood_alerts(spark: SparkSession, comments: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Days on which a community is unusually negative, corrected when late comments arrive."""
    folder = folder or work_dir(spark, "streams/mood_alerts")
    values, moves, quarantine, alerts = (BatchTable(f"{folder}/{name}") for name in ("out", "moves", "quarantine", "alerts"))
    totals = LC.Totals(f"{folder}/totals")
    enrich = M.mood_enricher(inputs.table(spark, data_dir, "sentiment_lexicon"))
    source = lambda: comment_stream(spark, comments, max_files=_max_files(spark))
    run_chain(
        [
            lambda: S.start_service(source(), enrich, values, quarantine, f"{folder}/checkpoint", trigger),
            lambda: LC.start_moves(values.read_stream(spark, LC.VALUES), moves, f"{folder}/moves-checkpoint", trigger),
            lambda: LC.start_totals(spark, moves, totals, f"{folder}/totals-checkpoint", trigger),
            lambda: M.start_alerts(spark, totals, alerts, f"{folder}/alerts-checkpoint", trigger),
        ],
        trigger,
    )
    return M.current_alerts(spark, alerts)


def stream_count_changelog(spark: SparkSession, labels: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """The label stream's count changelog per sentiment, built trigger by trigger."""
    folder = folder or work_dir(spark, "streams/count_changelog")
    changes, _, checkpoint = _dirs(spark, "count_changelog", folder)
    totals = f"{folder}/totals"
    run_available(
        R.start_count_changelog(
            label_stream(spark, labels, max_files=_max_files(spark)), "sentiment", changes, totals, checkpoint, trigger
        )
    )
    return changes.read(spark).drop("batch_id")


def stream_comment_label_join(spark: SparkSession, comments: str, labels: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    changes, _, checkpoint = _dirs(spark, "comment_label_join", folder)
    run_available(
        R.start_comment_label_join(
            comment_stream(spark, comments, max_files=_max_files(spark)),
            label_stream(spark, labels, max_files=_max_files(spark)),
            changes,
            checkpoint,
            trigger,
        )
    )
    return R.comment_label_join_result(spark, changes)


def csv_ingest_to_stream(spark: SparkSession, files: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Land the accepted comments of a folder of CSV files as a comment stream, and return what it holds.

    ``<folder>/comments`` can be followed by every job that takes a comment
    stream; rejected records are in ``<folder>/quarantine``.
    """
    landing = CsvLanding(folder or work_dir(spark, "streams/csv"))
    run_chain([lambda: landing.start(spark, files, trigger, _max_files(spark))], trigger)
    return landing.read(spark)


def live_reports_from_csv(spark: SparkSession, files: str, data_dir: str, folder: str | None = None, trigger: dict | None = None) -> DataFrame:
    """From CSV files to the three reports: comments per language, per sentiment class, and the top keywords.

    The comments are landed as a stream, three services enrich it, and each
    report follows its service. All progress is kept in ``folder``.
    """
    folder = folder or work_dir(spark, "streams/reports")
    landing = CsvLanding(folder)
    starts = [lambda: landing.start(spark, files, trigger, _max_files(spark))]
    kept = {}
    for kind, top in (("language", None), ("sentiment", None), ("keywords", K.TOP_KEYWORDS)):
        steps, totals, best = live_counts(spark, landing.comments.path, data_dir, kind, f"{folder}/{kind}", trigger, top)
        starts += steps
        kept[kind] = best or totals
    run_chain(starts, trigger)
    report = lambda kind, name: kept[kind].read(spark).select(F.lit(name).alias("report"), F.col("value").alias("name"), "qty")
    return report("language", "language").unionByName(report("sentiment", "sentiment")).unionByName(report("keywords", "keyword"))


def follow_stored_streams(spark: SparkSession, comments: str, keywords: str, labels: str, folder: str, trigger: dict | None = None) -> DataFrame:
    """Follow stored comment and keyword records (Avro) and labels (delimited text) as one stream, by ``source``.

    Labels whose key is no integer go to ``<folder>/quarantine``.
    """
    out, quarantine, checkpoint = _dirs(spark, "stored", folder)
    parts = {
        "comment": read_comment_stream(spark, comments),
        "keywords": read_keyword_stream(spark, keywords),
        "label": read_label_stream(spark, labels).withColumn("id", strict_long(F.col("msg_key"))),
    }
    comment, keyword, label = (part.withColumn("source", F.lit(name)) for name, part in parts.items())
    stored = comment.unionByName(keyword, allowMissingColumns=True).unionByName(label, allowMissingColumns=True)

    def store(batch: DataFrame, batch_id: int) -> None:
        bad = (F.col("source") == "label") & F.col("id").isNull()
        quarantine.write(batch.where(bad).select("log_partition", "log_offset", "msg_key", "sentiment"), batch_id)
        columns = ["source", "log_partition", "log_offset", "id", *COMMENT_FIELDS, "keywords", "sentiment"]
        out.write(batch.where(~bad).select(columns), batch_id)

    query = stored.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    run_chain([lambda: query.trigger(**(trigger or CATCH_UP)).start()], trigger)
    return out.read(spark).drop("batch_id")


def stored_streams_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the comments, their keywords and the outside labels, and follow all three from storage."""
    root = work_dir(spark, "streams/stored")
    comments, keywords, labels = (f"{root}/{name}" for name in ("comments", "keywords", "labels"))
    log = inputs.comment_log(spark, data_dir)
    projection = records.comment_projection(log)
    found = K.extract_keywords(records.comment_dedupe(log), inputs.table(spark, data_dir, "stop_words"))
    write_comments(projection, comments)
    write_keywords(projection.select("log_partition", "log_offset", "id").join(found, "id"), keywords)
    write_labels(inputs.table(spark, data_dir, "sentiment_out"), labels)
    return follow_stored_streams(spark, comments, keywords, labels, f"{root}/followed")


# Expected final results of stream jobs, as DuckDB SQL, where the
# batch equivalent can be stated in SQL.

COMMENT_STREAM_SUBSCRIBE_SQL = "SELECT * FROM comment_log"

TYPED_STREAM_VIEW_SQL = "SELECT msg_key, sentiment FROM sentiment_out"
