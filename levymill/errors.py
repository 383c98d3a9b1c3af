"""Exceptions that abort a job."""


class InputError(ValueError):
    """Raised when an input is missing or invalid. The message lists every problem found."""

    def __init__(self, *problems: str):
        super().__init__("; ".join(problems))
        self.problems = problems


class ReproductionError(RuntimeError):
    """Raised when a stored result cannot be reproduced from its stored inputs."""
