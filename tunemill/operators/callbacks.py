"""Load user-defined callbacks by name and fingerprint them to detect changes.

A resumed job may reuse stored rewards only if they came from the same function. Names cannot establish that, since
all lambdas and partial applications share theirs, and neither can pickles, which embed paths and line numbers.
"""

from __future__ import annotations

import copyreg
import dis
import hashlib
import pkgutil
import runpy
import sys
import sysconfig
from collections.abc import Callable, Iterator, Mapping
from functools import cache, cached_property
from importlib import metadata
from importlib.util import find_spec, resolve_name
from inspect import CO_VARARGS, CO_VARKEYWORDS
from types import CodeType, FunctionType, ModuleType

from pyspark import Accumulator, Broadcast

_LIBRARY_PATH_PREFIXES = (
    *{
        sysconfig.get_path(name)
        for name in ("stdlib", "platstdlib", "purelib", "platlib")
    },
    "<frozen",
)
_PRIMITIVE_TYPES = (type(None), type(...), bool, int, float, complex, str, bytes, range)
_CODE_ATTRIBUTES = [
    "argcount",
    "posonlyargcount",
    "kwonlyargcount",
    "code",
    "consts",
    "names",
    "varnames",
    "exceptiontable",
]

_distributions = cache(metadata.packages_distributions)


def load_callback(name: str) -> Callable:
    """Load a callable from ``package.module:function`` or ``path/to/file.py:function``.

    A function loaded from a file is serialized with the job. A module must be installed on the executors.
    """
    source, _, attribute = name.rpartition(":")
    try:
        callback = (
            runpy.run_path(source)[attribute]
            if source.endswith(".py")
            else pkgutil.resolve_name(name)
        )
    except (OSError, ImportError, LookupError, AttributeError) as error:
        raise ValueError(f"cannot load {name!r}: {error!r}") from error
    if not callable(callback):
        raise ValueError(f"{name!r} is not a function")
    return callback


def fingerprint(callback: Callable | None) -> str:
    """Return a hash of a callback's code and bound values that is stable across processes.

    The hash recursively covers defaults, closures, partial arguments, the state and class of a callable object,
    referenced globals and ``import`` statements. User modules are imported for inspection; installed libraries are
    identified by version. The callback's source location and name do not affect the hash, but the Python version
    does.

    It does not cover data read at runtime, modules that only executors can import, or the state of unpicklable
    objects. In those cases, or to exclude irrelevant state, set a ``fingerprint`` string attribute on the callback
    and update it whenever the results change. The hash then depends only on that string.
    """
    return _Digester().digest(callback)


class _Digester:
    def __init__(self):
        self._open: list[int] = []
        self._definitions: dict[object, str] = {}

    def digest(self, value: object) -> str:
        if type(value) in _PRIMITIVE_TYPES:
            return hashlib.sha256(repr(value).encode()).hexdigest()
        if id(value) in self._open:
            return f"cycle of {len(self._open) - self._open.index(id(value))}"
        is_definition = isinstance(value, FunctionType | type)
        if is_definition and value in self._definitions:
            return self._definitions[value]
        self._open.append(id(value))
        digest = hashlib.sha256(
            " ".join(map(self.digest, self._parts(value))).encode()
        ).hexdigest()
        self._open.pop()
        if is_definition:
            self._definitions[value] = digest
        return digest

    def _parts(self, value: object) -> list:
        value_type = type(value)
        if callable(value) and isinstance(
            override := getattr(value, "fingerprint", None), str
        ):
            return ["stated", override]
        if value_type in (list, tuple, dict):
            return [
                value_type.__name__,
                *(value.items() if value_type is dict else value),
            ]
        if isinstance(value, set | frozenset):
            return [value_type, *sorted(map(self.digest, value))]
        if isinstance(value, CodeType):
            variadic_flags = value.co_flags & (CO_VARARGS | CO_VARKEYWORDS)
            return [
                "code",
                variadic_flags,
                *(getattr(value, f"co_{name}") for name in _CODE_ATTRIBUTES),
            ]
        if isinstance(value, FunctionType):
            return _function_parts(value)
        if isinstance(value, type):
            return _class_parts(value)
        if isinstance(value, ModuleType):
            return ["module", *_get_package_version(value.__name__)]
        return [value_type, *_get_object_state(value)]


def _function_parts(function: FunctionType) -> list:
    code = function.__code__
    cells = [_get_cell_contents(cell) for cell in function.__closure__ or ()]
    parts = [
        "function",
        code,
        function.__defaults__,
        function.__kwdefaults__,
        vars(function),
        cells,
    ]
    if code.co_filename.startswith(_LIBRARY_PATH_PREFIXES):
        return [*parts, *_get_package_version(function.__globals__.get("__name__", ""))]
    names = sorted(
        {name for block in _walk_code_objects(code) for name in block.co_names}
    )
    imported = [
        _resolve_import(*statement, function.__globals__.get("__package__"))
        for statement in _iter_imports(code)
    ]
    members = [
        list(_resolve_names(vars(obj), names, (obj,)))
        for obj in (*cells, *imported)
        if _is_user_module(obj)
    ]
    return [*parts, *_resolve_names(function.__globals__, names), *imported, *members]


def _class_parts(cls: type) -> list:
    if cls.__module__ in sys.modules and not _is_user_module(
        sys.modules[cls.__module__]
    ):
        return ["class", cls.__qualname__, *_get_package_version(cls.__module__)]
    members = {
        name: member
        for name, member in vars(cls).items()
        if callable(member)
        or name == "__call__"
        or not name.startswith(("__", "_abc_"))
    }
    return ["class", cls.__bases__, members]


def _get_object_state(value: object) -> list:
    """Return the object state to hash, usually whatever pickle would serialize."""
    if isinstance(value, Broadcast):
        return [value.value]
    if isinstance(value, Accumulator):
        return []
    if isinstance(value, property):
        return [value.fget]
    if isinstance(value, cached_property):
        return [value.func]
    wrapped = [value.__wrapped__] if hasattr(value, "__wrapped__") else []
    try:
        reducer = copyreg.dispatch_table.get(type(value))
        reduced = reducer(value) if reducer else value.__reduce_ex__(4)
    except TypeError:
        return wrapped
    if isinstance(reduced, str):
        return [getattr(value, "__module__", None), reduced, *wrapped]
    return [
        *(list(part) if isinstance(part, Iterator) else part for part in reduced),
        *wrapped,
    ]


def _get_cell_contents(cell) -> object:
    try:
        return cell.cell_contents
    except ValueError:
        return "unbound"


def _walk_code_objects(code: CodeType) -> Iterator[CodeType]:
    """Yield ``code`` and the code objects of all nested functions and classes."""
    yield code
    for constant in code.co_consts:
        if isinstance(constant, CodeType):
            yield from _walk_code_objects(constant)


def _iter_imports(code: CodeType) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield the module name, as written, and the imported names of each ``import`` statement."""
    for block in _walk_code_objects(code):
        instructions = [
            instr
            for instr in dis.get_instructions(block)
            if instr.opname != "EXTENDED_ARG"
        ]
        for level, fromlist, instr in zip(
            instructions, instructions[1:], instructions[2:]
        ):
            if instr.opname == "IMPORT_NAME":
                yield "." * level.argval + instr.argval, fromlist.argval or ()


def _resolve_import(
    name: str, fromlist: tuple[str, ...], package: str | None
) -> ModuleType | list[str]:
    """Import and return a user module. For a library, which may be slow to import, return its name and version."""
    try:
        name = resolve_name(name, package)
        top_level = name.partition(".")[0]
        spec = None if top_level in sys.stdlib_module_names else find_spec(top_level)
        paths = spec.submodule_search_locations or [spec.origin] if spec else []
        if any(path and not path.startswith(_LIBRARY_PATH_PREFIXES) for path in paths):
            return __import__(name, fromlist=fromlist)
    except (ImportError, ValueError):
        return [name]
    return [
        name,
        *sorted(
            map(metadata.version, _distributions().get(top_level, ()) if spec else ())
        ),
    ]


def _resolve_names(
    scope: Mapping[str, object], names: list[str], visited: tuple = ()
) -> Iterator[tuple[str, object]]:
    """Yield ``(name, value)`` for each of ``names`` found in ``scope``, recursing into user modules."""
    for name in filter(scope.__contains__, names):
        value = scope[name]
        yield name, value
        if _is_user_module(value) and value not in visited:
            yield from _resolve_names(vars(value), names, (*visited, value))


def _is_user_module(value: object) -> bool:
    if not isinstance(value, ModuleType):
        return False
    path = getattr(value, "__file__", None) or next(
        iter(getattr(value, "__path__", ())), None
    )
    return (
        not path.startswith(_LIBRARY_PATH_PREFIXES)
        if path
        else value.__name__ not in sys.builtin_module_names
    )


def _get_package_version(module_name: str) -> list[str]:
    package = sys.modules.get(module_name.partition(".")[0])
    return [module_name, str(getattr(package, "__version__", ""))]
