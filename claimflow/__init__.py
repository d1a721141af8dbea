"""claimflow: insurance-claim intake as composable Spark jobs.

Raw API responses and landed envelope files go in; typed staging rows, an
upserted submissions table and an incrementally refreshed table of each
claim's latest version come out.  Every operator is a DataFrame-to-DataFrame
function built from Spark built-ins, so Catalyst plans, prunes and pushes
down the whole job.
"""

__version__ = "0.1.0"
