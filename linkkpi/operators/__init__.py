"""DataFrame transforms: feed facts, per-value reports, join and KPIs, legacy stores, audits."""
