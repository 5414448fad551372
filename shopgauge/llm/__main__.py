"""CLI entry point: list the corpus plans, or run one on a folder of tables."""

from shopgauge.__main__ import main
from shopgauge.llm import plans
from shopgauge.plans.catalog import plans_in

if __name__ == "__main__":
    main(plans=plans_in(plans))
