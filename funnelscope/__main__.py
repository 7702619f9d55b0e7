"""Entry point for ``python -m funnelscope`` and ``spark-submit funnelscope/__main__.py``."""

import sys

from funnelscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
