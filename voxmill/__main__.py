from voxmill.cli import main

main()
