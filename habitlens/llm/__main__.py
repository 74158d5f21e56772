"""Apply a corpus operator to the tables in a directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from habitlens.llm.plans import PLANS
from habitlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected operator."""
    parser = argparse.ArgumentParser(
        prog="python -m habitlens.llm", description=__doc__
    )
    parser.add_argument("name", choices=PLANS)
    parser.add_argument("input", help="the folder with documents, embeddings or pages")
    parser.add_argument("output", help="a new folder to write the result to")
    args = parser.parse_args(argv)
    PLANS[args.name](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
