"""``pyspark.ml`` estimator and model for sigmoid networks.

``SigmoidNetwork`` fits a network of any hidden widths to any vector target by
full-batch L-BFGS on the mean half squared error.  The training projection
(features and target only) is persisted once, in compact blocks, every loss and gradient
evaluation is one distributed pass over it, and it is released when the fit
ends, whatever the outcome.  Training rows never reach the driver; only the
parameter vector and its gradient do.

Starting point, in order: ``resume`` from a fitted model; the
``initialWeights`` param; else seeded (or freshly drawn, then recorded)
uniform weights.  The topology is read from the data in every case and must
match the given weights.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmanet.operators import kernel, lbfgs
from sigmanet.operators.gradient import loss_and_gradient
from sigmanet.operators.held import held_blocks, in_blocks
from sigmanet.operators.init import draw_seed, init_vector
from sigmanet.operators.network import Network, activation_column


class _NetworkParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "input vector column (array<double>)",
                        typeConverter=TypeConverters.toString)
    targetCol = Param(Params._dummy(), "targetCol", "target vector column (array<double>)",
                      typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(featuresCol="features", targetCol="target", outputCol="output")

    def getFeaturesCol(self) -> str:
        return self.getOrDefault(self.featuresCol)

    def getTargetCol(self) -> str:
        return self.getOrDefault(self.targetCol)

    def getOutputCol(self) -> str:
        return self.getOrDefault(self.outputCol)


class SigmoidNetwork(Estimator, _NetworkParams):
    """Estimator of a fully connected network with sigmoid units on every layer."""

    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "widths of the hidden layers (may be empty)",
                         typeConverter=TypeConverters.toListInt)
    maxIter = Param(Params._dummy(), "maxIter", "most accepted L-BFGS iterations", typeConverter=TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "stop when 10 iterations lower the loss by at most tol times the start loss",
                typeConverter=TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "seed of the starting weights (drawn and recorded when unset)",
                 typeConverter=TypeConverters.toInt)
    initialWeights = Param(Params._dummy(), "initialWeights", "starting weights, flat",
                           typeConverter=TypeConverters.toListFloat)
    numPartitions = Param(Params._dummy(), "numPartitions",
                          "tasks per training pass (default: the partitions of the data)",
                          typeConverter=TypeConverters.toInt)
    memory = Param(Params._dummy(), "memory", "L-BFGS correction pairs kept", typeConverter=TypeConverters.toInt)

    def __init__(self, *, hiddenLayers=None, maxIter=100, tol=1e-4, seed=None, initialWeights=None,
                 numPartitions=None, memory=10, featuresCol="features", targetCol="target",
                 outputCol="output") -> None:
        super().__init__()
        self._setDefault(hiddenLayers=[], maxIter=100, tol=1e-4, memory=10)
        kwargs = dict(hiddenLayers=hiddenLayers, maxIter=maxIter, tol=tol, seed=seed,
                      initialWeights=initialWeights, numPartitions=numPartitions, memory=memory,
                      featuresCol=featuresCol, targetCol=targetCol, outputCol=outputCol)
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _training_rows(self, dataset: DataFrame) -> DataFrame:
        """The training projection; data that the caller has in blocks of features and target is used as it is."""
        if in_blocks(dataset):
            return dataset
        return dataset.select(
            F.col(self.getFeaturesCol()).alias("features"), F.col(self.getTargetCol()).alias("target")
        )

    def _topology(self, rows: DataFrame) -> tuple[int, ...]:
        from sigmanet.plans.registry import infer_topology_sizes

        return tuple(infer_topology_sizes(rows, list(self.getOrDefault(self.hiddenLayers))))

    def _fit(self, dataset: DataFrame) -> "SigmoidNetworkModel":
        return self._train(dataset, start=None)

    def fitWithCallback(self, dataset: DataFrame, on_iteration) -> "SigmoidNetworkModel":
        """``fit``, calling ``on_iteration(iteration, loss, network)`` at the start and after every accepted step."""
        return self._train(dataset, start=None, on_iteration=on_iteration)

    def resume(self, model: "SigmoidNetworkModel", dataset: DataFrame) -> "SigmoidNetworkModel":
        """Continue from a fitted model's weights on the same or new data; the model is left unchanged.

        The data's widths must match the model's.  The optimiser history starts
        empty, so two short runs differ from one long run.
        """
        return self._train(dataset, start=model.network)

    def _train(self, dataset: DataFrame, start: Network | None, on_iteration=None) -> "SigmoidNetworkModel":
        spark = dataset.sparkSession
        rows = self._training_rows(dataset)
        if start is None and self.isSet(self.initialWeights):
            weights = np.asarray(self.getOrDefault(self.initialWeights), dtype=np.float64)
            topo_hint = None
        elif start is not None:
            weights = start.weights.copy()
            topo_hint = start.topology
        else:
            weights, topo_hint = None, None
        with held_blocks(rows, self.getOrDefault(self.numPartitions) if self.isSet(self.numPartitions) else None) as rows:
            parts = rows.rdd.getNumPartitions()
            if start is not None:
                from sigmanet.plans.registry import infer_topology_sizes

                widths = infer_topology_sizes(rows, [])
                if widths[0] != topo_hint[0] or widths[-1] != topo_hint[-1]:
                    raise ValueError(
                        f"the data has {widths[0]} inputs and {widths[-1]} outputs; "
                        f"the model takes {topo_hint[0]} and gives {topo_hint[-1]}"
                    )
                topology = topo_hint
            else:
                topology = self._topology(rows)
            seed = self.getOrDefault(self.seed) if self.isSet(self.seed) else None
            if weights is None:
                if seed is None:
                    seed = draw_seed()
                weights = init_vector(spark, topology, seed)
            kernel.check_weights(weights, topology)
            seen = {"n": 0}

            def objective(w: np.ndarray) -> tuple[float, np.ndarray]:
                r = loss_and_gradient(rows, w, topology, num_partitions=parts)
                seen["n"] = r.n
                return r.loss, r.gradient

            callback = None
            if on_iteration is not None:
                def callback(i: int, f: float, w: np.ndarray) -> None:
                    on_iteration(i, f, Network(topology, w.copy()))

            result = lbfgs.minimize(
                objective, weights,
                max_iter=self.getOrDefault(self.maxIter),
                tol=self.getOrDefault(self.tol),
                memory=self.getOrDefault(self.memory),
                callback=callback,
            )
        model = SigmoidNetworkModel(Network(topology, result.x), result.history, seed, result.reason, seen["n"])
        return self._copyValues(model)


class SigmoidNetworkModel(Model, _NetworkParams):
    """A fitted network: ``transform`` adds the output column; weights are exposed as a table."""

    def __init__(self, network: Network, lossHistory: list[float] | None = None, seed: int | None = None,
                 stopReason: str = "", trainingRows: int = 0) -> None:
        super().__init__()
        self.network = network
        self.trainingRows = trainingRows
        self.lossHistory = list(lossHistory or [])
        self.seed = seed
        self.stopReason = stopReason

    @classmethod
    def from_weights(cls, weights, topology) -> "SigmoidNetworkModel":
        """A model from given weights and topology; the length is checked."""
        return cls(Network(tuple(topology), np.asarray(weights, dtype=np.float64)))

    @property
    def topology(self) -> tuple[int, ...]:
        return self.network.topology

    @property
    def weights(self) -> np.ndarray:
        return self.network.weights

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        return dataset.withColumn(self.getOutputCol(),
                                  activation_column(spark, self.network, self.getFeaturesCol()))

    def activations(self, dataset: DataFrame, layer: int, outputCol: str = "activation") -> DataFrame:
        """The values of layer ``0 <= layer <= L`` for every row (layer 0 is the input)."""
        spark = dataset.sparkSession
        return dataset.withColumn(outputCol, activation_column(spark, self.network, self.getFeaturesCol(), layer))

    def weightsTable(self, spark) -> DataFrame:
        """(pos, layer, src, dst, is_bias, weight) rows of the weights."""
        from sigmanet.plans.registry import network_table

        return network_table(spark, self.network)

    def lossHistoryTable(self, spark) -> DataFrame:
        """(iteration, loss) of the accepted iterations, starting at 0."""
        return spark.createDataFrame(list(enumerate(self.lossHistory)), "iteration int, loss double")
