"""Reader for corpus tables, each stored as `<name>.parquet` in a data directory.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id, text, lang, source, n_chars` |
| `embeddings` | `vec_id, embedding, label` |
| `pages` | `page_id, url, html` |
| `benchmark` | `item_id, text`, and optionally `answer` |
"""

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))
