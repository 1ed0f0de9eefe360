"""The jobs: Gold KPIs, reports, checks, derivations, planning and profiling, each with its reference SQL."""
