"""Multi-step write jobs: loads, corrections, deletes, migrations and exports.

A job that modifies tables takes the target ``Database``. Its dry-run counterpart takes a session
and a source, runs the job on a working copy in scratch space and returns what was written, so a
change can be previewed before it is applied. The ``sql`` directory defines each result in plain
SQL, which the tests run on DuckDB.
"""
