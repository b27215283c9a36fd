"""DataFrame -> DataFrame steps: decoding, connections, rules, matching, detection, alerts.

Where a step's result can be stated in plain SQL, that statement sits beside the code as a
``.sql`` file over the input tables (named as in the input folder). It is an independent
definition of the result, used to check the DataFrame code with another engine.
"""

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
