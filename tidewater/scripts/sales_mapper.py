"""Mapper: staged sales CSV lines on stdin -> ``ProductID<TAB>SalesAmount``.

Skips header lines and lines whose product or amount is not numeric, so a
header or a dirty row never fails the job.
"""

import sys


def main() -> None:
    for raw in sys.stdin:
        fields = raw.rstrip("\n").rstrip("\r").split(",")
        if len(fields) < 6:
            continue
        product, amount = fields[3].strip('"'), fields[5].strip('"')
        try:
            float(amount)
            int(product)
        except ValueError:
            continue
        sys.stdout.write(f"{product}\t{amount}\n")


if __name__ == "__main__":
    main()
