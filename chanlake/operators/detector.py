"""Object detectors run inside Spark tasks.

A detector is built once per task by a factory and called on image bytes; it
returns parallel lists of class ids and scores, with no threshold of its own,
and raises on an image it cannot read. ``run_detector`` is the
``mapInPandas`` body: Arrow batches of (path, content) in, one output row per
image out, with the error text of an image that failed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark import cloudpickle

# Task code in this module is shipped by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Detector(Protocol):
    def detect(self, image: bytes) -> tuple[list[int], list[float]]:
        """Class ids and scores of the objects found in one image."""


class UnreadableImage(ValueError):
    """The bytes are not an image the detector can decode."""


class ByteSignatureDetector:
    """A deterministic stand-in detector, for tests and dry runs.

    It accepts JPEG-framed bytes (at least 16 bytes, starting FF D8 and ending
    FF D9) and reads objects from fixed byte positions: ``b[4] mod 4``
    objects, object i with class id ``b[5 + 2i] mod 40`` and score
    ``(b[6 + 2i] + 1) / 257``. It proves the distributed job, not detection
    quality.
    """

    classes = 40

    def detect(self, image: bytes) -> tuple[list[int], list[float]]:
        b = bytes(image or b"")
        if len(b) < 16 or b[:2] != b"\xff\xd8" or b[-2:] != b"\xff\xd9":
            raise UnreadableImage("not a complete JPEG stream")
        k = b[4] % 4
        ids = [b[5 + 2 * i] % self.classes for i in range(k)]
        scores = [(b[6 + 2 * i] + 1) / 257 for i in range(k)]
        return ids, scores


class OnnxDetector:
    """A detector backed by an ONNX model file, run with onnxruntime.

    ``decode`` turns image bytes into the model's input array and ``postprocess``
    turns the raw outputs into (class ids, scores); both depend on the model
    export, so they are supplied by the caller.
    """

    def __init__(self, model_path: str, decode: Callable, postprocess: Callable):
        import onnxruntime

        self.session = onnxruntime.InferenceSession(model_path)
        self.input_name = self.session.get_inputs()[0].name
        self.decode = decode
        self.postprocess = postprocess

    def detect(self, image: bytes) -> tuple[list[int], list[float]]:
        outputs = self.session.run(None, {self.input_name: self.decode(image)})
        return self.postprocess(outputs)


def run_detector(factory: Callable[[], Detector]) -> Callable[[Iterator], Iterator]:
    """The ``mapInPandas`` function that applies a detector to (path, content) batches."""

    def apply(batches):
        import pandas as pd

        model = None
        for pdf in batches:
            if model is None:
                model = factory()  # built once per task, and only when the task has photos
            ids, scores, errors = [], [], []
            for content in pdf["content"]:
                try:
                    c, s = model.detect(content)
                    ids.append([int(x) for x in c])
                    scores.append([float(x) for x in s])
                    errors.append(None)
                except Exception as exc:  # an image that fails is reported, not fatal
                    ids.append(None)
                    scores.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": pdf["path"], "class_ids": ids, "scores": scores, "error": errors})

    return apply
