"""The session's S3A settings in the terms of Arrow's S3 client, with which tasks read the bucket.

A setting that changes where, how or as whom a bucket is reached is either honoured or refused.
Settings that only tune Hadoop's own client, such as buffer sizes, have no bearing and are ignored.
"""

from collections.abc import Mapping

PREFIX = "fs.s3a."

# Hadoop's names, and Arrow's for the same thing.
_RENAMED = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_KEYS = ("access_key", "secret_key", "session_token")

# Credential providers that amount to the given keys or to Arrow's own search of the machine.
_USUAL_PROVIDERS = frozenset(
    """SimpleAWSCredentialsProvider TemporaryAWSCredentialsProvider IAMInstanceCredentialsProvider
    EnvironmentVariableCredentialsProvider ProfileCredentialsProvider DefaultCredentialsProvider
    DefaultAWSCredentialsProviderChain InstanceProfileCredentialsProvider
    ContainerCredentialsProvider WebIdentityTokenFileCredentialsProvider""".split()
)
_ANONYMOUS = "AnonymousAWSCredentialsProvider"
_ASSUMED_ROLE = "AssumedRoleCredentialProvider"
_WITHOUT_COUNTERPART = (
    "signing-algorithm",
    "delegation.token.binding",
    "security.credential.provider.path",
    "accesspoint.arn",
)


class UnsupportedSettingError(ValueError):
    """Tasks cannot reach the storage in the way that the session asks for."""


def _unsupported_setting_error(
    name: str, settings: Mapping[str, str]
) -> UnsupportedSettingError:
    return UnsupportedSettingError(
        f"tasks cannot read S3 with {PREFIX}{name}={settings[name]}"
    )


def _resolve_bucket_settings(
    hadoop_settings: Mapping[str, str], bucket: str
) -> dict[str, str]:
    """The settings without their prefix; those made for this very bucket win."""
    return {
        key.removeprefix(prefix): value
        for prefix in (PREFIX, f"{PREFIX}bucket.{bucket}.")
        for key, value in hadoop_settings.items()
        if key.startswith(prefix)
    }


def _is_enabled(settings: Mapping[str, str], name: str, default: bool = False) -> bool:
    return settings.get(name, str(default)).lower() == "true"


def _with_credentials(options: dict, settings: Mapping[str, str]) -> dict:
    """The options under the first credential provider that applies."""
    listed = settings.get("aws.credentials.provider", "").replace(",", " ").split()
    providers = [name.rpartition(".")[2] for name in listed]
    if set(providers) - _USUAL_PROVIDERS - {_ANONYMOUS, _ASSUMED_ROLE}:
        raise _unsupported_setting_error("aws.credentials.provider", settings)
    if _ASSUMED_ROLE in providers:
        if "access_key" in options or "assumed.role.arn" not in settings:
            raise _unsupported_setting_error("aws.credentials.provider", settings)
        return {**options, "role_arn": settings["assumed.role.arn"]}
    if (
        providers[:1] == [_ANONYMOUS]
        or _ANONYMOUS in providers
        and "access_key" not in options
    ):
        return {name: options[name] for name in options.keys() - _KEYS} | {
            "anonymous": True
        }
    return options


def arrow_options(hadoop_settings: Mapping[str, str], bucket: str) -> dict:
    """The arguments of ``pyarrow.fs.S3FileSystem`` that reach a bucket as Hadoop would."""
    settings = _resolve_bucket_settings(hadoop_settings, bucket)
    refused = [name for name in _WITHOUT_COUNTERPART if name in settings]
    refused += [
        name for name in ["requester.pays.enabled"] if _is_enabled(settings, name)
    ]
    for name in ("encryption.algorithm", "server-side-encryption-algorithm"):
        if settings.get(name, "").startswith(("SSE-C", "CSE")):
            refused.append(name)
    if refused:
        raise _unsupported_setting_error(refused[0], settings)

    options = {
        ours: settings[theirs]
        for theirs, ours in _RENAMED.items()
        if theirs in settings
    }
    options["scheme"] = (
        "https" if _is_enabled(settings, "connection.ssl.enabled", True) else "http"
    )
    options["force_virtual_addressing"] = not _is_enabled(settings, "path.style.access")
    if "://" in options.get("endpoint_override", ""):
        options["scheme"], options["endpoint_override"] = options[
            "endpoint_override"
        ].split("://")
    if (
        _is_enabled(settings, "path.style.access")
        and "endpoint_override" not in options
    ):
        # Arrow uses path-style addresses only with an endpoint that is spelled out.
        options.setdefault("region", "us-east-1")
        options["endpoint_override"] = f"s3.{options['region']}.amazonaws.com"
    if "proxy.host" in settings:
        secure = _is_enabled(settings, "proxy.ssl.enabled")
        options["proxy_options"] = {
            "scheme": "https" if secure else "http",
            "host": settings["proxy.host"],
            "port": int(settings.get("proxy.port", 443 if secure else 80)),
            "username": settings.get("proxy.username", ""),
            "password": settings.get("proxy.password", ""),
        }
    return _with_credentials(options, settings)
