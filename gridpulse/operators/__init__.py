"""DataFrame -> DataFrame operators composed by the jobs in ``gridpulse.plans``."""
