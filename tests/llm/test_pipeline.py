"""Pipeline integration tests and query plan checks for all jobs. Documents and addresses are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortflow.llm.__main__ import JOBS
from cohortflow.storage import materialize
from tests.llm.corpora import make_corpus, generate_prose, count_row_occurrences
from tests.runs import Run
from tests.support import make_arrow_table

NATIVE_JOB_NAMES = (
    "quality_verdicts",
    "personal_data_spans",
    "source_mix",
    "chat_examples",
)
NATIVE_JOBS = {name: JOBS[name] for name in NATIVE_JOB_NAMES}
OTHER_JOBS = {name: job for name, job in JOBS.items() if name not in NATIVE_JOB_NAMES}
OTHER_JOBS["pipeline"] = corpus_pipeline.run


@pytest.mark.parametrize("chosen", [NATIVE_JOBS, OTHER_JOBS], ids=["native", "other"])
def test_empty_tables_produce_empty_results_and_scalable_plans(
    spark, sample, tmp_path, chosen
):
    for name in ("documents", "labels", "benchmark", "conversations"):
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    run = Run(spark, chosen, str(tmp_path))
    assert {name: run.result(name).num_rows for name in chosen} == dict.fromkeys(
        chosen, 0
    )
    assert not re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", run.plans)
    assert bool(re.search("Python|Arrow|Pandas", run.plans)) == (chosen is OTHER_JOBS)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    item = generate_prose(500, 25)
    benchmark = make_arrow_table("item_id bigint, text string", [(1, item)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    texts = {n: generate_prose(n, 200) for n in range(20)} | {
        None: generate_prose(20, 200),
        21: None,
        22: generate_prose(22, 200).upper(),
        23: generate_prose(0, 200),
        24: f"{generate_prose(24, 200)} {item}",
        25: f"{generate_prose(25, 200)} someone@mail.example",
    }
    rows = [(n, text, "en", ["web", None][(n or 0) % 2]) for n, text in texts.items()]
    docs = make_corpus(spark, [*rows, rows[1]]).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_input, docs = docs, materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        dropped_ids.append(
            sorted(
                n
                for (n,) in count_row_occurrences(stage_input, "doc_id")
                - count_row_occurrences(docs, "doc_id")
            )
        )
    assert dropped_ids == [[21, 22], [1, 23], [24], []]
    redacted = f"{generate_prose(25, 200)} [EMAIL]"
    assert count_row_occurrences(docs.where("doc_id = 25"), "text", "n_chars") == {
        (redacted, len(redacted)): 1
    }

    words_per_source = Counter()
    for row in corpus_pipeline.mix(spark, docs, str(tmp_path)).collect():
        words_per_source[row.source] += len(row.text.split())
    assert words_per_source == {"web": round(4401 * 5 / 7), None: round(4401 * 2 / 7)}
