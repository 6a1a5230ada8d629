"""Entry point for ``python -m cinelake`` and ``spark-submit``."""

from cinelake.cli import main

main()
