"""The lifetime models as ``pyspark.ml`` estimators: fit once, save, load and score anywhere.

``BgNbd`` and ``GammaGamma`` find the parameters with distributed fits; their models
are transformers that add forecasts to any table with the input columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from patronage.operators import bgnbd, gamma_gamma, model_fits


def _number(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toFloat)


def _text(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toString)


class _Configured(DefaultParamsReadable, DefaultParamsWritable):
    """Parameters given by keyword, readable by name."""

    @keyword_only
    def __init__(self, **kwargs):
        super().__init__()
        self._setDefault(**self._defaults)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def get(self, name: str):
        return self.getOrDefault(name)


class _PurchaseColumns(Params):
    frequencyCol = _text("frequencyCol", "number of purchases")
    recencyCol = _text("recencyCol", "weeks from the first to the latest purchase")
    ageCol = _text("ageCol", "weeks since the first purchase")
    _defaults = {"frequencyCol": "frequency", "recencyCol": "recency_cltv_weekly", "ageCol": "T_weekly"}


class BgNbdModel(_Configured, Model, _PurchaseColumns):
    """Adds the expected number of purchases in the next weeks, one column per horizon."""

    r = _number("r", "shape of the purchase rates")
    alpha = _number("alpha", "scale of the purchase rates, in weeks")
    a = _number("a", "first shape of the drop-out probabilities")
    b = _number("b", "second shape of the drop-out probabilities")
    objective = _number("objective", "minimised objective of the fit")
    customers = _number("customers", "customers that the model was fitted to")
    horizons = Param(Params._dummy(), "horizons", "weeks to forecast", typeConverter=TypeConverters.toListFloat)
    outputCols = Param(Params._dummy(), "outputCols", "a column per horizon", typeConverter=TypeConverters.toListString)
    logCols = Param(Params._dummy(), "logCols", "logarithms of the first forecasts", typeConverter=TypeConverters.toListString)
    _defaults = _PurchaseColumns._defaults | {
        "horizons": [12.0, 24.0], "outputCols": ["exp_sales_3_month", "exp_sales_6_month"], "logCols": [],
    }

    @property
    def parameters(self) -> bgnbd.BgNbdParams:
        return bgnbd.BgNbdParams(*(self.get(n) for n in ("r", "alpha", "a", "b")))

    def setHorizons(self, horizons: dict[str, float], logs: Sequence[str] = ()) -> BgNbdModel:
        """Forecast these columns, each for so many weeks; ``logs`` names columns for their logarithms."""
        return self._set(outputCols=list(horizons), horizons=list(horizons.values()), logCols=list(logs))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return bgnbd.with_expected_purchases(
            dataset, dict(zip(self.get("outputCols"), self.get("horizons"))), self.parameters,
            self.get("frequencyCol"), self.get("recencyCol"), self.get("ageCol"), self.get("logCols"),
        )


class BgNbd(_Configured, Estimator, _PurchaseColumns):
    """Fits the BG/NBD purchase model by penalised maximum likelihood."""

    penalizer = _number("penalizer", "weight of the squared parameters in the objective")
    _defaults = _PurchaseColumns._defaults | {"penalizer": model_fits.BGNBD_PENALIZER}

    def _fit(self, dataset: DataFrame) -> BgNbdModel:
        columns = {n: self.get(n) for n in _PurchaseColumns._defaults}
        fit = model_fits.bgnbd_fit(dataset, *columns.values(), penalizer=self.get("penalizer")).first()
        if not fit["n_customers"]:
            raise ValueError("no customers to fit the purchase model to")
        return BgNbdModel(
            **columns, **{n: fit[n] for n in ("r", "alpha", "a", "b", "objective")}, customers=float(fit["n_customers"])
        )


class _SpendColumns(Params):
    frequencyCol = _text("frequencyCol", "number of purchases")
    valueCol = _text("valueCol", "mean value of a purchase")
    _defaults = {"frequencyCol": "frequency", "valueCol": "monetary_cltv_avg"}


class GammaGammaModel(_Configured, Model, _SpendColumns):
    """Adds the expected value of a purchase."""

    p = _number("p", "shape of a customer's purchase values")
    q = _number("q", "shape of the customers' scales")
    v = _number("v", "scale of the customers' scales")
    objective = _number("objective", "minimised objective of the fit")
    customers = _number("customers", "customers that the model was fitted to")
    outputCol = _text("outputCol", "expected value of a purchase")
    _defaults = _SpendColumns._defaults | {"outputCol": "exp_average_value"}

    @property
    def parameters(self) -> gamma_gamma.GammaGammaParams:
        return gamma_gamma.GammaGammaParams(*(self.get(n) for n in ("p", "q", "v")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = gamma_gamma.expected_order_value(self.get("frequencyCol"), self.get("valueCol"), *self.parameters)
        return dataset.withColumn(self.get("outputCol"), value)


class GammaGamma(_Configured, Estimator, _SpendColumns):
    """Fits the Gamma-Gamma spend model by penalised maximum likelihood."""

    penalizer = _number("penalizer", "weight of the squared parameters in the objective")
    _defaults = _SpendColumns._defaults | {"penalizer": model_fits.GAMMA_GAMMA_PENALIZER}

    def _fit(self, dataset: DataFrame) -> GammaGammaModel:
        columns = {n: self.get(n) for n in _SpendColumns._defaults}
        fit = model_fits.gamma_gamma_fit(dataset, *columns.values(), penalizer=self.get("penalizer")).first()
        if not fit["n_customers"]:
            raise ValueError("no customers to fit the spend model to")
        return GammaGammaModel(**columns, **{n: fit[n] for n in ("p", "q", "v", "objective")}, customers=float(fit["n_customers"]))
