"""Reducer (and combiner): ``key<TAB>number`` lines sorted by key on stdin ->
one ``key<TAB>sum`` line per key, summed exactly as decimals."""

import sys
from decimal import Decimal


def main() -> None:
    current, total = None, Decimal(0)
    for raw in sys.stdin:
        key, _, value = raw.rstrip("\n").partition("\t")
        if key != current:
            if current is not None:
                sys.stdout.write(f"{current}\t{total}\n")
            current, total = key, Decimal(0)
        total += Decimal(value)
    if current is not None:
        sys.stdout.write(f"{current}\t{total}\n")


if __name__ == "__main__":
    main()
