"""Jobs that write tables.

Each job writes its tables under fixed names in its output directory, and a rerun overwrites only
those tables. If no output directory is given, the job uses a new one in shared storage.
"""
