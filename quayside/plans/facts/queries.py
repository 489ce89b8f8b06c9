"""Fact queries over a data directory: ``tallies`` is the fact index and ``tally_lines`` holds raw CSV lines."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, expr

from quayside.operators import facets, summaries
from quayside.operators.ranking import descending_rank_order, with_rank
from quayside.operators.search import first_page, match
from quayside.plans.facts import exports, inspection, loading, publishing
from quayside.plans.facts.loading import FACTS, QUARANTINE
from quayside.plans.smoke import with_square
from quayside.session import materialize, materialize_with_metrics, new_scratch_path
from quayside.sources.csv_files import CsvFiles
from quayside.sources.files import read_files
from quayside.sources.ledger import FILES_PER_BATCH
from quayside.sources.search_cluster import open_destination
from quayside.sources.shards import SHARD, lookup_by_key, stage_sharded
from quayside.sources.store import IndexStore, create_scratch_store
from quayside.sources.tables import read_table

# CTEs that parse tally_lines into headers and validated records.
CSV_RECORDS_SQL = """
filled AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place,
           [nullif(CASE WHEN regexp_full_match(c, '"([^"]|"")*"') THEN replace(c[2:-2], '""', '"') ELSE c END, '')
            FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM tally_lines WHERE trim(line, ' ') <> ''
),
headers AS (SELECT file_id, cells AS header FROM filled WHERE place = 1),
texts AS (
    SELECT file_id, line_no, line, cells,
           cells[len(header) + 1 - list_position(list_reverse(header), 'State')] AS state,
           cells[len(header) + 1 - list_position(list_reverse(header), 'Color')] AS color,
           cells[len(header) + 1 - list_position(list_reverse(header), 'Count')] AS count_text
    FROM filled JOIN headers USING (file_id) WHERE place > 1
),
records AS (
    SELECT *, nullif(regexp_extract(count_text, '^ *([+-]?[0-9]+) *$', 1), '') AS digits,
           TRY_CAST(digits AS INTEGER) AS "count"
    FROM texts
),
files AS (SELECT DISTINCT file_id FROM tally_lines)
"""

RANKED_SUMMARIES_SQL = """
summaries AS (
    SELECT 'state_summary' AS index_name, state AS label, sum("count")::BIGINT AS total_count, avg("count") AS avg_count
    FROM tallies GROUP BY state
    UNION ALL
    SELECT 'color_summary', color, sum("count")::BIGINT, NULL FROM tallies GROUP BY color
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY index_name ORDER BY total_count DESC, label)::INTEGER AS rank,
           count(*) OVER (PARTITION BY index_name) AS documents
    FROM summaries
)
"""


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records and the total and average ``count`` per state, ranked by total."""
    return publishing.ranked_summary(read_table(spark, data_dir, "tallies"), "state")


STATE_SUMMARY_SQL = """
SELECT state, count(*) AS total_records, sum("count")::BIGINT AS total_count, avg("count") AS avg_count,
       row_number() OVER (ORDER BY sum("count") DESC, state)::INTEGER AS rank
FROM tallies GROUP BY state
"""


def color_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records and the total ``count`` per color, ranked by total."""
    return publishing.ranked_summary(
        read_table(spark, data_dir, "tallies"), "color"
    ).drop("avg_count")


COLOR_SUMMARY_SQL = """
SELECT color, count(*) AS total_records, sum("count")::BIGINT AS total_count,
       row_number() OVER (ORDER BY sum("count") DESC, color)::INTEGER AS rank
FROM tallies GROUP BY color
"""


def shared_scan_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per state and per color, with each dimension's cardinality, in a single scan."""
    return summaries.count_by_dimensions(
        read_table(spark, data_dir, "tallies"), ["state", "color"]
    )


SHARED_SCAN_SUMMARIES_SQL = """
SELECT 'state' AS dimension, state AS label, count(*) AS documents, count(*) OVER () AS distinct_values
FROM tallies GROUP BY state
UNION ALL
SELECT 'color', color, count(*), count(*) OVER () FROM tallies GROUP BY color
"""


def upper_keys_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by state and color case-insensitively, counting the spelling variants in each group."""
    return summaries.summarize_ignoring_case(
        read_table(spark, data_dir, "tallies"), ["state", "color"]
    )


UPPER_KEYS_SUMMARY_SQL = """
SELECT upper(replace(t.state, 'ß', 'ss')) AS state, upper(replace(t.color, 'ß', 'ss')) AS color,
       count(DISTINCT [t.state, t.color]) AS spellings, count(*) AS total_records, sum("count")::BIGINT AS total_count
FROM tallies t GROUP BY 1, 2
"""


def top_colors_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three colors by total in each state, along with the state total."""
    return summaries.drill_down(
        read_table(spark, data_dir, "tallies"), "state", "color", size=3
    )


TOP_COLORS_PER_STATE_SQL = """
SELECT state, row_number() OVER (PARTITION BY state ORDER BY sum("count") DESC, color)::INTEGER AS rank, color,
       count(*) AS documents, sum("count")::BIGINT AS total_count,
       sum(sum("count")) OVER (PARTITION BY state)::BIGINT AS state_total
FROM tallies WHERE state IS NOT NULL AND color IS NOT NULL AND "count" IS NOT NULL
GROUP BY state, color QUALIFY rank <= 3
"""


def match_keyword(spark: SparkSession, data_dir: str, state: str = "CA") -> DataFrame:
    """Return the first ten documents matching ``state``, with the total hit count."""
    hits = match(read_table(spark, data_dir, "tallies"), "state", state)
    return first_page(hits, [asc("doc_id")], 10).drop("rank")


MATCH_KEYWORD_SQL = """
SELECT *, count(*) OVER () AS total_hits FROM tallies WHERE state = 'CA' ORDER BY doc_id LIMIT 10
"""


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by ``count`` and the index size, as a sanity check after a load."""
    return first_page(
        read_table(spark, data_dir, "tallies"),
        descending_rank_order("count", "doc_id"),
        10,
    )


TOP_DOCUMENTS_SQL = """
SELECT *, row_number() OVER (ORDER BY "count" DESC, doc_id)::INTEGER AS rank, count(*) OVER () AS total_hits
FROM tallies QUALIFY rank <= 10
"""


def derive_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's count as ``number`` with its square, to benchmark scan speed without a shuffle."""
    return with_square(
        read_table(spark, data_dir, "tallies").select(
            "doc_id", col("count").alias("number")
        )
    )


DERIVE_SQUARED_SQL = 'SELECT doc_id, "count" AS number, "count"::BIGINT * "count" AS squared FROM tallies'


def terms_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent states, with document counts for other and missing states."""
    return facets.terms_facet(read_table(spark, data_dir, "tallies"), "state", 10).drop(
        "total_docs"
    )


TERMS_FACET_SQL = """
WITH buckets AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, state)::INTEGER AS rank, state, count(*) AS doc_count
    FROM tallies WHERE state IS NOT NULL GROUP BY state QUALIFY rank <= 10
)
SELECT *, ((SELECT count(state) FROM tallies) - sum(doc_count) OVER ())::BIGINT AS other_docs,
       (SELECT count(*) - count(state) FROM tallies) AS missing_docs
FROM buckets
"""


def multi_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fact index size and its five most frequent states and colors in a single scan."""
    return loading.index_statistics(read_table(spark, data_dir, "tallies"))


INDEX_STATISTICS_SQL = """
SELECT 'total' AS facet, 1 AS rank, NULL::VARCHAR AS label, count(*) AS doc_count FROM facts
UNION ALL
SELECT 'by_state', row_number() OVER (ORDER BY count(*) DESC, state)::INTEGER AS rank, state, count(*)
FROM facts WHERE state IS NOT NULL GROUP BY state QUALIFY rank <= 5
UNION ALL
SELECT 'by_color', row_number() OVER (ORDER BY count(*) DESC, color)::INTEGER AS rank, color, count(*)
FROM facts WHERE color IS NOT NULL GROUP BY color QUALIFY rank <= 5
"""
MULTI_FACET_SQL = f"WITH facts AS (FROM tallies) {INDEX_STATISTICS_SQL}"


def published_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state and color summaries, then return the size and top three documents of each stored index."""
    store = create_scratch_store(spark, "summaries")
    publishing.publish_summaries(read_table(spark, data_dir, "tallies"), store)
    return publishing.verify_summaries(store)


PUBLISHED_VERIFICATION_SQL = f"""
WITH {RANKED_SUMMARIES_SQL}
SELECT index_name, rank, label, total_count, avg_count, documents FROM ranked WHERE rank <= 3
"""


def published_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state and color summaries, then build the dashboard report from the stored indices."""
    store = create_scratch_store(spark, "summaries")
    publishing.publish_summaries(read_table(spark, data_dir, "tallies"), store)
    return publishing.dashboard_report(store)


PUBLISHED_REPORT_SQL = f"""
WITH {RANKED_SUMMARIES_SQL},
worded AS (
    SELECT *, coalesce(label, 'null') || ': ' || coalesce(printf('%,d', total_count), 'null') AS text FROM ranked
)
SELECT 'states' AS section, rank,
       rank || '. ' || text || ' (média: ' || coalesce(printf('%.2f', avg_count), 'null') || ')' AS line
FROM worded WHERE index_name = 'state_summary' AND rank <= 5
UNION ALL SELECT 'colors', rank, text || ' registros' FROM worded WHERE index_name = 'color_summary' AND rank <= 10
UNION ALL SELECT 'totals', 1, 'Estados únicos: ' || count(*) FROM worded WHERE index_name = 'state_summary'
UNION ALL SELECT 'totals', 2, 'Cores únicas: ' || count(*) FROM worded WHERE index_name = 'color_summary'
"""


def summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-state totals from the fact index, then upsert the totals from the raw CSV files."""
    store = create_scratch_store(spark, "state-totals")
    publishing.merge_facts(read_table(spark, data_dir, "tallies"), store, "indexed")
    publishing.merge_files(
        CsvFiles(read_table(spark, data_dir, "tally_lines")), store, "landed"
    )
    return publishing.read_merged_summary(store, "landed")


SUMMARY_MERGE_SQL = f"""
WITH {CSV_RECORDS_SQL},
facts AS (
    SELECT state, "count", false AS landed FROM tallies
    UNION ALL SELECT state, "count", true FROM records WHERE "count" IS NOT NULL
)
SELECT state, count(*) AS total_records, sum("count")::BIGINT AS total_count, avg("count") AS avg_count,
       CASE WHEN bool_and(landed) THEN 'inserted' WHEN bool_or(landed) THEN 'updated' ELSE 'kept' END AS outcome
FROM facts GROUP BY state
"""


def csv_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to reveal schema drift before a load."""
    return inspection.infer_column_types(
        CsvFiles(read_table(spark, data_dir, "tally_lines"))
    )


CSV_SCHEMA_REPORT_SQL = rf"""
WITH {CSV_RECORDS_SQL},
fields AS (SELECT file_id, generate_subscripts(header, 1) AS column_no, unnest(header) AS field FROM headers),
cell_values AS (
    SELECT *, regexp_full_match(v, '[+-]?[0-9]+') AS whole
    FROM (SELECT file_id, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS v FROM records)
    WHERE v IS NOT NULL
)
SELECT file_id, column_no::INTEGER AS column_no, field,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(whole AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       count(v) AS filled
FROM fields LEFT JOIN cell_values USING (file_id, column_no) GROUP BY file_id, column_no, field
"""


def fact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files and return the typed documents from the fact index."""
    lines, store = _prepare_fact_load(spark, data_dir)
    loading.load_facts(CsvFiles(lines), store)
    return store.read(FACTS)


FACT_DOCUMENTS_SQL = f"""
WITH {CSV_RECORDS_SQL} SELECT file_id, state, color, "count" FROM records WHERE "count" IS NOT NULL
"""


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files and return each quarantined record with its source line and rejection reason."""
    lines, store = _prepare_fact_load(spark, data_dir)
    loading.load_facts(CsvFiles(lines), store)
    return store.read(QUARANTINE).select("file_id", "line_no", "line", "reason")


LOAD_QUARANTINE_SQL = f"""
WITH {CSV_RECORDS_SQL}
SELECT file_id, line_no, line,
       CASE WHEN coalesce(trim(count_text, ' '), '') = '' THEN 'missing'
            WHEN digits IS NOT NULL THEN 'out_of_range' ELSE 'not_integer' END AS reason
FROM records WHERE "count" IS NULL
"""


def load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid CSV files and return each file's status and indexed document count."""
    lines, store = _prepare_fact_load(spark, data_dir)
    file_statuses = loading.load_valid_files(CsvFiles(lines), store)
    return loading.with_file_row_count(file_statuses, store.read(FACTS), "documents")


LOAD_STRICT_SQL = f"""
WITH {CSV_RECORDS_SQL},
per_file AS (
    SELECT file_id, count(line_no) AS n, min(line_no) FILTER ("count" IS NULL) AS first_bad_line
    FROM files LEFT JOIN records USING (file_id) GROUP BY file_id
)
SELECT file_id, CASE WHEN n = 0 THEN 'empty' WHEN first_bad_line IS NULL THEN 'loaded' ELSE 'failed' END AS status,
       n AS records, first_bad_line, CASE WHEN first_bad_line IS NULL THEN n ELSE 0 END AS documents
FROM per_file
"""


def load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop a load partway, resume it, rerun it, and return totals per file and state."""
    lines, store = _prepare_fact_load(spark, data_dir)
    file_ids, metrics = materialize_with_metrics(
        lines.select("file_id").distinct(), files=count("*")
    )
    batch_size = min(max(math.ceil(metrics["files"] / 2), 1), FILES_PER_BATCH)
    read_batch = _partition_lines_by_batch(lines, file_ids, batch_size)
    for max_batches in (1, None, None):
        store = IndexStore(spark, store.location)
        loading.load_in_batches(
            file_ids, read_batch, store, "drill", batch_size, max_batches
        )
    return summaries.document_totals(store.read(FACTS), ["file_id", "state"])


LOAD_RESUME_SQL = f"""
WITH {CSV_RECORDS_SQL}
SELECT file_id, state, count(*) AS documents, sum("count")::BIGINT AS total_count
FROM records WHERE "count" IS NOT NULL GROUP BY file_id, state
"""


def retry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files, widen ``count`` to 64 bits, and retry the quarantined records."""
    lines, store = _prepare_fact_load(spark, data_dir)
    loading.load_facts(CsvFiles(lines), store)
    loading.widen_count(store)
    retry_results = loading.retry_quarantined(store)
    return loading.with_file_row_count(retry_results, store.read(FACTS), "documents")


RETRY_REJECTS_SQL = f"""
WITH {CSV_RECORDS_SQL},
widened AS (SELECT file_id, "count" IS NULL AS refused, TRY_CAST(digits AS BIGINT) AS wide FROM records)
SELECT file_id, count(*) FILTER (refused) AS retried, count(wide) FILTER (refused) AS recovered,
       count(*) - count(wide) AS still_rejected,
       coalesce(sum(wide) FILTER (refused), 0)::DECIMAL(38, 0) AS recovered_total, count(wide) AS documents
FROM widened GROUP BY file_id HAVING retried > 0
"""


def check_loaded(
    spark: SparkSession, data_dir: str, fail_if_empty: bool = False
) -> DataFrame:
    """Load the CSV files, then reconcile each file's record count against the index and the quarantine."""
    lines, store = _prepare_fact_load(spark, data_dir)
    files = CsvFiles(lines)
    loading.load_facts(files, store)
    return loading.reconcile(files, store, fail_if_empty)


CHECK_LOADED_SQL = f"""
WITH {CSV_RECORDS_SQL}
SELECT file_id, count(line_no) AS records_read, count("count") AS written, records_read - written AS rejected,
       written > 0 AS passed
FROM files LEFT JOIN records USING (file_id) GROUP BY file_id
"""


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts to ten shards keyed by state and return each state's shard number and totals."""
    sharded_facts = _build_sharded_fact_store(spark, data_dir).read(FACTS)
    return summaries.document_totals(sharded_facts, ["state", SHARD]).withColumnRenamed(
        SHARD, "partition_no"
    )


def shard_lookup(
    spark: SparkSession, data_dir: str, state: str | None = "CA"
) -> DataFrame:
    """Write the facts to ten shards keyed by state, then aggregate one state by color, reading only its shard."""
    return summaries.document_totals(
        lookup_by_key(_build_sharded_fact_store(spark, data_dir), FACTS, [state]),
        ["color"],
    )


SHARD_LOOKUP_SQL = """
SELECT color, count(*) AS documents, sum("count")::BIGINT AS total_count FROM tallies WHERE state = 'CA' GROUP BY color
"""


def bulk_actions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fact as a bulk index action targeting ``tallies_copy``, then read the export back."""
    documents = read_table(spark, data_dir, "tallies").drop("doc_id")
    export_dir = new_scratch_path(spark, "actions")
    exports.export_actions(documents, "tallies_copy", export_dir)
    return exports.read_actions(spark, export_dir, documents.schema)


BULK_ACTIONS_EXPORT_SQL = """
SELECT 'tallies_copy' AS _index, struct_pack(state, color, "count") AS _source FROM tallies
"""


def search_connector_write(
    spark: SparkSession, data_dir: str, dry_run: bool = True
) -> DataFrame:
    """Export the facts and their summaries to a search cluster. A dry run only builds, stores and counts the requests.

    If ``dry_run`` is false, requests are sent to ``spark.quayside.search.url``; an error is raised if it is unset.
    """
    destination = open_destination(
        spark, dry_run_folder=new_scratch_path(spark, "requests") if dry_run else None
    )
    return exports.send_facts(
        read_table(spark, data_dir, "tallies"),
        create_scratch_store(spark, "summaries"),
        destination,
    )


def _partition_lines_by_batch(
    lines: DataFrame, file_ids: DataFrame, files_per_step: int
) -> Callable[[Sequence], DataFrame]:
    """Write the lines once, partitioned by batch, and return a function that reads a single batch's partition."""
    spark = lines.sparkSession
    staging_dir = new_scratch_path(lines.sparkSession, "steps")
    batch_id = expr(f"(rank - 1) div {files_per_step}").alias("step")
    file_batches = materialize(
        with_rank(file_ids, [asc("file_id")]).select("file_id", batch_id)
    )
    lines.join(file_batches, "file_id").write.partitionBy("step").parquet(staging_dir)
    batch_by_first_file = dict(
        file_batches.groupBy("step")
        .agg(F.min("file_id").alias("first"))
        .select("first", "step")
        .collect()
    )
    reader = spark.read.format("parquet").schema(lines.schema)
    return lambda ids: read_files(
        reader, f"{staging_dir}/step={batch_by_first_file[min(ids)]}"
    )


def _prepare_fact_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, IndexStore]:
    lines = read_table(spark, data_dir, "tally_lines")
    store = create_scratch_store(spark, "facts")
    loading.create_fact_index(store, traced_to=lines)
    return lines, store


def _build_sharded_fact_store(spark: SparkSession, data_dir: str) -> IndexStore:
    store = create_scratch_store(spark, "sharded-facts")
    store.publish(
        replace=[
            stage_sharded(
                store, FACTS, read_table(spark, data_dir, "tallies"), "state", 10
            )
        ]
    )
    return store
