"""Where the tests find each job: job name -> function of (spark, source_dir)."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["fleetmart.plans.feeds", "fleetmart.plans.enrichment", "fleetmart.plans.mart",
                "fleetmart.plans.refresh", "fleetmart.plans.reports", "fleetmart.plans.usage",
                "fleetmart.plans.identity", "fleetmart.plans.lifetime", "fleetmart.plans.consolidated", "fleetmart.plans.sketches",
                "fleetmart.plans.models", "fleetmart.plans.profiling", "fleetmart.streaming.jobs"]


def find_job(name: str):
    for module in PLAN_MODULES:
        try:
            mod = importlib.import_module(module)
        except ModuleNotFoundError:
            continue
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)
