"""Registry of predefined queries by name, used by the CLI."""

import inspect

from panelwise.queries import (
    cleaning,
    evaluation,
    features,
    files,
    imputation,
    modelling,
    profiles,
    sampling,
    streams,
)

QUERY_MODULES = (
    files,
    cleaning,
    imputation,
    features,
    profiles,
    sampling,
    modelling,
    evaluation,
    streams,
)

QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
