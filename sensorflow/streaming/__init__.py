"""Structured Streaming forms of the jobs: landing-folder sources, stateful processors and
checkpointed, restartable queries whose outputs are safe to replay."""
