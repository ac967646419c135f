"""Jobs on stored tables: the pipeline, the nightly close, maintenance and fault injection."""
