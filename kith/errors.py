"""Exceptions caused by invalid input rather than cluster failures."""


class InputError(ValueError):
    """Non-retryable error: the job's input or settings must be fixed first."""


class GraphWeightError(InputError):
    """The total graph weight is not positive, so modularity (which divides by it) is undefined."""

    def __init__(self, weight: int):
        super().__init__(f"the total graph weight must be positive, but it is {weight}")


class InvalidLineError(InputError):
    """A line could not be parsed as an edge in strict mode."""


class VertexIdError(InputError):
    """Vertex id conversion left a key unmapped or mapped two keys to the same id."""


class ResumeError(InputError):
    """The saved levels were produced by a run with different settings or input."""
