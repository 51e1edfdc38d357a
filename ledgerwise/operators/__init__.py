"""The data work: profiling, cleaning, offer and transaction features, series,
statistics, selection and bias checks, plus skew-safe building blocks."""
