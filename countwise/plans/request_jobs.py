"""Request-log ETL: route each logged HTTP request of the two stores to a typed command or a rejection.

The inventory service (``inventory.shop.example``) and the player service
(``arena.game.example``) share one log. Rows equal in ``req_id`` are the same
request logged twice. Routing is a set of column expressions over the parsed
URI and the decoded JSON body, so the whole log is classified in one narrow
pass; the only shuffle is the one that drops repeated log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import records as rc
from countwise.functions.timefn import hour_of
from countwise.operators.basic import one_per_key
from countwise.operators.sinks import write_table
from countwise.session import run_dir
from countwise.sources.tables import read_table

GUITAR_HOST = "inventory.shop.example"
PLAYER_HOST = "arena.game.example"

GUITAR_COMMANDS = ["add_quantity", "stock_filter", "list_guitars", "find_guitar", "create_guitar"]
PLAYER_COMMANDS = ["players_by_class", "find_player", "list_players", "add_player", "remove_player"]


def requests_of(log: DataFrame, host: str) -> DataFrame:
    """Logged requests to ``host`` (repeated log rows included): ``req_id, method, uri, body``.

    Callers drop the copies after decoding: copies are identical, so their
    decoded rows are too, and the shuffle then moves typed values instead of
    URIs and bodies.
    """
    return log.filter(F.col("host") == host).select("req_id", "method", "uri", "body")


def _parsed_uri(r: DataFrame) -> DataFrame:
    """Adds ``_path``, ``_query`` and the decoded query pairs ``_params``, each computed once."""
    staged = r.withColumns({"_path": rc.uri_path(F.col("uri")),
                            "_query": F.coalesce(rc.uri_query(F.col("uri")), F.lit(""))})
    return staged.withColumn("_params", rc.query_params("_query"))


def guitar_commands(log: DataFrame) -> DataFrame:
    """Inventory requests as commands with an HTTP status (200 accepted, 400 malformed, 404 no route)."""
    r = _parsed_uri(requests_of(log, GUITAR_HOST))
    path, query, params, method = F.col("_path"), F.col("_query"), F.col("_params"), F.col("method")
    inventory, root = path == "/api/guitar/inventory", path == "/api/guitar"
    command = (F.when((method == "POST") & inventory, F.lit("add_quantity"))
               .when((method == "GET") & inventory, F.lit("stock_filter"))
               .when((method == "GET") & root & (query == ""), F.lit("list_guitars"))
               .when((method == "GET") & root & rc.has_param(params, "id"), F.lit("find_guitar"))
               .when((method == "POST") & root, F.lit("create_guitar")))
    staged = r.select("req_id", "body", command.alias("command"),
                      rc.integer_text(rc.param(params, "id")).alias("_id"),
                      rc.integer_text(rc.param(params, "quantity")).alias("_qty"),
                      F.lower(rc.param(params, "inStock")).alias("_stock"))
    staged = rc.with_guitar(staged, "body", "_body")
    cmd = F.col("command")
    status = (F.when(cmd == "add_quantity",
                     F.when(F.col("_id").isNotNull() & F.col("_qty").isNotNull(), 200).otherwise(400))
              .when(cmd == "stock_filter", F.when(F.col("_stock").isin("true", "false"), 200).otherwise(400))
              .when(cmd == "list_guitars", 200)
              .when(cmd == "find_guitar", F.when(F.col("_id").isNotNull(), 200).otherwise(400))
              .when(cmd == "create_guitar", F.when(F.col("_body.valid"), 200).otherwise(400))
              .otherwise(404).cast("int"))
    ok = F.col("status") == 200
    return (staged.withColumn("status", status)
            .select("req_id", "command", "status",
                    F.when(ok & cmd.isin("add_quantity", "find_guitar"), F.col("_id")).alias("id"),
                    F.when(ok & (cmd == "add_quantity"), F.col("_qty"))
                    .when(ok & (cmd == "create_guitar"), F.col("_body.quantity")).alias("quantity"),
                    F.when(ok & (cmd == "stock_filter"), F.col("_stock") == "true").alias("in_stock"),
                    F.when(ok & (cmd == "create_guitar"), F.col("_body.make")).alias("make"),
                    F.when(ok & (cmd == "create_guitar"), F.col("_body.model")).alias("model"))
            .distinct())


def player_commands(log: DataFrame) -> DataFrame:
    """Player requests as commands with an HTTP status (200, 400 malformed, 404 no route, 405 method)."""
    return routed_player_rows(log).distinct()


def routed_player_rows(log: DataFrame) -> DataFrame:
    """The commands of every log row, repeated rows included."""
    r = _parsed_uri(requests_of(log, PLAYER_HOST))
    path, params, method = F.col("_path"), F.col("_params"), F.col("method")
    under = (path == "/api/player") | path.startswith("/api/player/")
    root = (path == "/api/player") | (path == "/api/player/")
    rest = F.when(path.startswith("/api/player/"), F.substr(path, F.lit(len("/api/player/") + 1)))
    segments = F.split(rest, "/", -1)
    one_segment = rest.isNotNull() & (rest != "") & ~rest.contains("/")
    class_route = ((F.size(segments) == 2) & (rc.decode_segment(F.get(segments, 0)) == "class")
                   & (F.get(segments, 1) != ""))
    by_path = one_segment & (method == "GET")
    command = (F.when((method == "GET") & class_route, F.lit("players_by_class"))
               .when(by_path, F.lit("find_player"))
               .when((method == "GET") & root & rc.has_param(params, "nickname"), F.lit("find_player"))
               .when((method == "GET") & root, F.lit("list_players"))
               .when((method == "POST") & under, F.lit("add_player"))
               .when((method == "DELETE") & under, F.lit("remove_player")))
    staged = r.select(
        "req_id", "body", command.alias("command"), under.alias("_under"), method.alias("_method"),
        F.when(by_path, rc.decode_segment(rest)).otherwise(rc.param(params, "nickname")).alias("_nick"),
        rc.decode_segment(F.get(segments, 1)).alias("_class"))
    staged = rc.with_player(staged, "body", "_body")
    cmd = F.col("command")
    status = (F.when(cmd == "list_players", 200)
              .when(cmd == "players_by_class", F.when(F.col("_class").isNotNull(), 200).otherwise(400))
              .when(cmd == "find_player", F.when(F.col("_nick").isNotNull(), 200).otherwise(400))
              .when(cmd.isin("add_player", "remove_player"),
                    F.when(F.col("_body.valid"), 200).otherwise(400))
              .when(F.col("_under") & ~F.col("_method").isin("GET", "POST", "DELETE"), 405)
              .otherwise(404).cast("int"))
    ok = F.col("status") == 200
    change = ok & cmd.isin("add_player", "remove_player")
    return (staged.withColumn("status", status)
            .select("req_id", "command", "status",
                    F.when(ok & (cmd == "find_player"), F.col("_nick"))
                    .when(change, F.col("_body.nickname")).alias("nickname"),
                    F.when(ok & (cmd == "players_by_class"), F.col("_class"))
                    .when(change, F.col("_body.character_class")).alias("character_class"),
                    F.when(change, F.col("_body.level")).alias("level")))


def _write_routed(commands: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write accepted commands as a change log and rejected requests to a quarantine table."""
    out = run_dir(spark, job)
    routed = write_table(commands, f"{out}/routed")
    write_table(routed.filter(F.col("status") == 200), f"{out}/change_log")
    write_table(routed.filter(F.col("status") != 200), f"{out}/quarantine")
    return routed


def run_guitar_route_requests(spark: SparkSession, tables: str) -> DataFrame:
    return _write_routed(guitar_commands(read_table(spark, tables, "http_requests")),
                         spark, "guitar_route_requests")


def run_player_route_requests(spark: SparkSession, tables: str) -> DataFrame:
    return _write_routed(player_commands(read_table(spark, tables, "http_requests")),
                         spark, "player_route_requests")


# --------------------------------------------------------------- JSON bodies

def guitar_json_decode(log: DataFrame) -> DataFrame:
    """Guitar creation bodies decoded, with ``valid`` and the first ``error``."""
    r = requests_of(log, GUITAR_HOST)
    r = r.filter((F.col("method") == "POST") & (rc.uri_path(F.col("uri")) == "/api/guitar"))
    return rc.with_guitar(r.select("req_id", "body"), "body", "d").select(
        "req_id", "d.valid", "d.make", "d.model", "d.quantity", "d.error").distinct()


def run_guitar_json_decode(spark: SparkSession, tables: str) -> DataFrame:
    return guitar_json_decode(read_table(spark, tables, "http_requests"))


def player_json_decode(log: DataFrame) -> DataFrame:
    """Player bodies of POST and DELETE requests decoded, with ``valid`` and the first ``error``."""
    r = requests_of(log, PLAYER_HOST)
    r = r.filter(F.col("method").isin("POST", "DELETE") & F.col("body").isNotNull())
    return rc.with_player(r.select("req_id", "body"), "body", "d").select(
        "req_id", "d.valid", "d.nickname", "d.character_class", "d.level", "d.error").distinct()


def run_player_json_decode(spark: SparkSession, tables: str) -> DataFrame:
    return player_json_decode(read_table(spark, tables, "http_requests"))


def guitar_json_encode(guitars: DataFrame) -> DataFrame:
    return guitars.select("id", rc.guitar_json("make", "model", "quantity").alias("json"))


def run_guitar_json_encode(spark: SparkSession, tables: str) -> DataFrame:
    return guitar_json_encode(read_table(spark, tables, "guitars"))


def player_json_encode(players: DataFrame) -> DataFrame:
    return players.select("nickname",
                          rc.player_json("nickname", "character_class", "level").alias("json"))


def run_player_json_encode(spark: SparkSession, tables: str) -> DataFrame:
    return player_json_encode(read_table(spark, tables, "players"))


GUITAR_JSON_ENCODE_SQL = """
SELECT id, json_object('make', make, 'model', model, 'quantity', quantity)::VARCHAR AS json FROM guitars
"""

PLAYER_JSON_ENCODE_SQL = """
SELECT nickname, json_object('nickname', nickname, 'characterClass', character_class, 'level', level)::VARCHAR AS json
FROM players
"""


# -------------------------------------------------------------------- volume

def request_volume_by_route(log: DataFrame) -> DataFrame:
    """Requests per host, hour of logging (UTC) and method."""
    return (one_per_key(log, ["req_id"], "host", "method", hour_of("received_at").alias("hour"))
            .groupBy("host", "hour", "method").agg(F.count(F.lit(1)).alias("n_requests"))
            .select("host", "hour", "method", "n_requests"))


REQUEST_VOLUME_BY_ROUTE_SQL = """
SELECT host, time_bucket(INTERVAL 1 HOUR, received_at) AS hour, method, count(*)::BIGINT AS n_requests
FROM (SELECT DISTINCT req_id, host, method, received_at FROM http_requests) GROUP BY 1, 2, 3
"""


def run_request_volume_by_route(spark: SparkSession, tables: str) -> DataFrame:
    return request_volume_by_route(read_table(spark, tables, "http_requests"))
