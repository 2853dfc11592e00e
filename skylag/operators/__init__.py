"""DataFrame -> DataFrame operators: cleaning, enrichment, trailing history,
encoding, sampling, evaluation, calibration and model fitting."""
