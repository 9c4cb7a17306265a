"""Turn raw documents into token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage except the last returns rows of ``docs`` with the schema unchanged.

:func:`run` previews the pipeline in scratch space. :func:`build`, which the script calls, persists its output.
"""

import argparse
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import decontamination, mixing, quality_rules, simhash
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.queries import store_and_verify
from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import materialize, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels."""
    return quality_rules.drop_low_quality(
        docs, quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to its source weight, in training order."""
    return mixing.sample_in_training_order(
        docs, mixing.plan_mix(docs, mixing.build_tiered_schedules(docs))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the samples as token ids in training order, then read back and return their locations and checksums."""
    return store_and_verify(docs, path, keep_order=True)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = ()
    for _, stage in STAGES:
        with scratch_scope() as pending_cleanup:
            pending_cleanup.update(previous_outputs)
            docs = materialize(stage(spark, docs, sf_dir))
            pending_cleanup.remove(docs)
        previous_outputs = (docs,)
    return docs


def _prepare_output_folder(spark: SparkSession, output: str, sf_dir: str) -> Folder:
    """Initialize the output folder if it is empty; otherwise check that it holds a build from the same input."""
    folder = Folder(spark, output)
    input_path = Folder(spark, sf_dir).path
    if not folder.names("*"):
        folder.create_text("input.txt", input_path)
    elif not folder.has("input.txt") or folder.read_text("input.txt") != input_path:
        raise FileExistsError(
            f"{folder.path} holds something other than a build from {input_path}"
        )
    return folder


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages, persist their results under ``output`` and return each stage's path. Rerun to resume a build.

    Each stage writes its result to ``rows``, and the last also writes the token store to ``tokens``. An incomplete
    stage restarts in a new folder; nothing is deleted. The input must not change between attempts.
    """
    folder = _prepare_output_folder(spark, output, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    paths = {}
    for name, stage in STAGES:
        if not folder.has(marker := f"{name}/finished.txt"):
            attempt_dir = f"{name}/{uuid4().hex}"
            options = (
                {"path": f"{folder.path}/{attempt_dir}/tokens"}
                if stage is write_tokens
                else {}
            )
            with scratch_scope():
                stage(spark, docs, sf_dir, **options).write.parquet(
                    f"{folder.path}/{attempt_dir}/rows"
                )
            folder.create_text(marker, attempt_dir)
        paths[name] = f"{folder.path}/{folder.read_text(marker)}"
        docs = spark.read.parquet(f"{paths[name]}/rows")
    return paths


def main(arguments: Sequence[str] | None = None) -> None:
    """Build token files from a corpus, and print how many rows each stage gave and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder, or that of a build to resume")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit supplies it"
    )
    args = parser.parse_args(arguments)
    spark = build_session(args.master)
    for name, path in build(spark, args.input, args.output).items():
        print(f"{name:26}{spark.read.parquet(f'{path}/rows').count():>14,}  {path}")


if __name__ == "__main__":
    main()
