"""Command-line interface. See `python -m footfall --help`."""

import sys
from collections.abc import Sequence

from footfall.cli.arguments import build_parser
from footfall.errors import FootfallError


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        command(**options)
    except FootfallError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
