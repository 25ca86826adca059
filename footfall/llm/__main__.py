"""Run a corpus job and write its result. See `python -m footfall.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from footfall.llm import plans
from footfall.session import build_session

JOBS = {
    plan.__name__: plan
    for plan in (
        plans.quality_ledger,
        plans.quality_ablations,
        plans.license_findings,
        plans.source_mix,
        plans.quality_scores,
        plans.near_duplicate_classes,
        plans.toxicity_scores,
        plans.tokenized_documents,
        plans.document_fingerprints,
        plans.repeated_passages,
        plans.archived_pages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="footfall.llm",
        epilog="\n".join(
            f"{name:24}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of those below")
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels and pages"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
